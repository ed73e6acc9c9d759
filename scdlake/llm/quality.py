"""Quality rules: statistics of whole texts, and an isolation forest over them.

Two rules reject a text outright. The others are statistics without a fixed
limit: a forest of random splits finds documents that few splits set apart from
the rest, and labelled rows say how unusual a document must be to go.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scdlake.llm.words import add_columns, gram_hashes, spans, texts, word_hashes
from scdlake.operators.joins import broadcast_if_small
from scdlake.session import stage

#: Fewest words of a document, and the largest share of its words in repeated runs.
FEWEST_WORDS, MOST_REPEATED = 50, 0.5
#: Trees of the forest, fewest rows of a tree (if there are as many), and most levels of splits.
TREES, TREE_ROWS, MOST_LEVELS = 100, 256, 10
#: Largest share of good labelled documents that the threshold may reject.
GOOD_LOST = 0.02

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares that the forest splits on.
SHARES = ("word_length", "symbols", "dup_lines", "repeats")

SYMBOL = np.array([chr(b) in "#*$%&|<>" for b in range(256)])


def repeated_words(words: np.ndarray, n: int = 3) -> int:
    """Words that lie in a run of ``n`` words found twice or more in the text."""
    grams = gram_hashes(words, n)
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    cover = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[which] > 1) if len(grams) else np.empty(0, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + n, -1)
    return int((np.cumsum(cover) > 0).sum())


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts and shares of one text."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = spans(data)
    n = len(starts)
    letters = np.count_nonzero((data & 0xC0) != 0x80) - np.count_nonzero((data == 32) | ((data > 8) & (data < 14)))
    symbols = int(SYMBOL[data].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    copies = len(lines) - len(set(lines))
    repeats = repeated_words(word_hashes(text))
    shares = [letters / max(1, n), symbols / max(1, n), copies / max(1, len(lines)), repeats / max(1, n)]
    return [n, int(letters), symbols, copies, repeats], shares


def add_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Append the counts (``COUNTS``) and, as ``_shares``, what the forest splits on; a null text has no words."""
    fields = [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField("_shares", T.ArrayType(T.DoubleType()))]

    def compute(column: pa.Array) -> list[pa.Array]:
        rows = [statistics(x) for x in texts(column)]
        counts = np.array([r[0] for r in rows], np.int64).reshape(-1, len(COUNTS))
        return [pa.array(c) for c in counts.T] + [pa.array([r[1] for r in rows], pa.list_(pa.float64()))]

    return add_columns(df, text, T.StructType(fields), compute)


def tree_count(n: int) -> int:
    """In how many trees each of ``n`` rows stands, so that a tree has ``TREE_ROWS`` rows at least, or all."""
    return min(TREES, -(-TREE_ROWS * TREES // max(1, n)))


class IsolationForest:
    """Trees of random splits; a short path to a leaf marks an unusual row.

    All rows take part, dealt over the trees. A tree grows one level at a time
    from the number of rows and the ranges of values at its nodes. ``rows`` is an
    array, or stands for ``n`` rows of a table: a function that gets the forest
    grown so far and returns for each node, in order, its number (see ``place``),
    rows, and lowest and highest values.
    """

    def __init__(self, rows: np.ndarray | Callable[[IsolationForest], tuple[np.ndarray, ...]], n: int | None = None, seed: int = 7):
        n, ranges = (len(rows), ranges_of(rows)) if n is None else (n, rows)
        random = np.random.default_rng(seed)
        per_tree = n * tree_count(n) / TREES
        self.depth = int(np.clip(np.ceil(np.log2(max(2, per_tree))), 1, MOST_LEVELS))
        self.levels = 0
        self.nodes = 2 ** (self.depth + 1)
        self.feature = np.zeros(TREES * self.nodes, np.int64)
        self.cut = np.full(TREES * self.nodes, np.inf)  # a leaf sends every row left, at no cost
        self.path = np.full(TREES * self.nodes, np.nan)
        for level in range(self.depth + 1):
            self.levels = level
            self.grow(*ranges(self), random)
        self.path = np.nan_to_num(self.path, nan=self.depth)
        self.usual = average_path(per_tree)

    def grow(self, nodes: np.ndarray, counts: np.ndarray, low: np.ndarray, high: np.ndarray, random: np.random.Generator) -> None:
        """Split the nodes of the lowest level whose rows differ; the others become leaves."""
        for node, n, a, b in zip(nodes, counts, low, high):
            if not np.isnan(self.path[node]):
                continue  # below a leaf
            mixed = np.flatnonzero(b > a)
            if self.levels == self.depth or not len(mixed):
                tree, place = divmod(int(node), self.nodes)
                while place < self.nodes:
                    self.path[tree * self.nodes + place] = self.levels + average_path(n)
                    place *= 2
                continue
            k = random.choice(mixed)
            self.feature[node] = k
            self.cut[node] = min(random.uniform(a[k], b[k]), np.nextafter(b[k], a[k]))

    def place(self, rows: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Number of the lowest node that each row reaches in its tree; ``trees`` has a column, or one for each tree to try."""
        base, every = trees * self.nodes, np.arange(len(rows))[:, None]
        node = np.ones((len(rows), trees.shape[1]), np.int64)
        for _ in range(self.levels):
            at = base + node
            node = 2 * node + (rows[every, self.feature[at]] > self.cut[at])
        return base + node

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 (usual) to 1 (set apart at once), to four decimals."""
        paths = self.path[self.place(rows, np.arange(TREES)[None, :])]
        return np.round(2 ** (-paths.mean(axis=1) / max(self.usual, 1e-9)), 4)


def average_path(n: float) -> float:
    """Mean depth of a failed search in a binary tree of ``n`` rows."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def ranges_of(rows: np.ndarray) -> Callable[[IsolationForest], tuple[np.ndarray, ...]]:
    """What a forest asks of rows in memory."""
    copies = tree_count(len(rows))
    trees = (np.arange(len(rows))[:, None] + np.arange(copies)).reshape(-1, 1) % TREES
    rows = np.repeat(rows, copies, axis=0)

    def ranges(forest: IsolationForest) -> tuple[np.ndarray, ...]:
        place = forest.place(rows, trees).ravel()
        order = np.argsort(place, kind="stable")
        nodes, first, counts = np.unique(place[order], return_index=True, return_counts=True)
        return nodes, counts, np.minimum.reduceat(rows[order], first), np.maximum.reduceat(rows[order], first)

    return ranges


def grow_forest(rows: DataFrame, key: str) -> IsolationForest:
    """The forest of all ``rows``, a stored table with ``_shares``; Spark finds the ranges of every level."""
    n = rows.count()
    first = F.pmod(F.xxhash64(F.col(key).cast("string"), "_shares"), F.lit(TREES))
    trees = F.transform(F.sequence(F.lit(0), F.lit(tree_count(n) - 1)), lambda i: ((first + i) % TREES).cast("double"))
    dealt = rows.select("_shares", F.explode(trees).alias("_tree")).select(F.concat("_shares", F.array("_tree")).alias("_point"))
    value = lambda k: F.col("_point")[k]

    def ranges(forest: IsolationForest) -> tuple[np.ndarray, ...]:
        sent = rows.sparkSession.sparkContext.broadcast(forest)

        def compute(column: pa.Array) -> list[pa.Array]:
            points = np.asarray(column.flatten(), np.float64).reshape(-1, len(SHARES) + 1)
            return [pa.array(sent.value.place(points[:, :-1], points[:, -1:].astype(np.int64)).ravel())]

        placed = add_columns(dealt, "_point", T.StructType([T.StructField("node", T.LongType())]), compute)
        found = placed.groupBy("node").agg(
            F.count("*"), *[f(value(k)) for f in (F.min, F.max) for k in range(len(SHARES))]).toPandas().sort_values("node").to_numpy(np.float64)
        return found[:, 0].astype(np.int64), found[:, 1], found[:, 2:2 + len(SHARES)], found[:, 2 + len(SHARES):]

    return IsolationForest(ranges, n)


def threshold(scores: np.ndarray, bad: np.ndarray, good: np.ndarray, lost: float = GOOD_LOST) -> float:
    """The score above which bad rows outweigh good ones most, by share of their kind.

    ``scores`` ascend; ``bad`` and ``good`` are the numbers of rows with each. At
    most a share ``lost`` of the good rows lies above the result. Without rows of
    both kinds it is infinite.
    """
    if not bad.sum() or not good.sum():
        return float("inf")
    above = [1 - np.cumsum(kind) / kind.sum() for kind in (bad, good)]
    gain = np.where(above[1] <= lost, above[0] - above[1], -1.0)
    return float(scores[gain.argmax()])


def base_failed() -> F.Column:
    """Whether the rules with a fixed limit reject a row with ``COUNTS``."""
    return (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def judge_quality(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Append the counts, ``base_failed``, ``anomaly`` (0 to 1) and ``kept`` to every row.

    The forest grows from the statistics of every text that the fixed rules
    let pass, and every labelled one of them counts for its threshold. A null text
    has no words and fails. Without labels of both kinds only the fixed rules
    reject.
    """
    usable = stage(add_statistics(df.select(key, text), text).where(~base_failed()).select(key, "_shares"), "shares")
    sent = df.sparkSession.sparkContext.broadcast(grow_forest(usable, key))

    def compute(column: pa.Array) -> list[pa.Array]:
        values = np.asarray(column.flatten(), np.float64).reshape(-1, len(SHARES))
        return [pa.array(sent.value.score(values))]

    scored = lambda rows: add_columns(rows, "_shares", T.StructType([T.StructField("anomaly", T.DoubleType())]), compute)
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.min(label).alias("_good"))
    labelled = scored(usable.join(broadcast_if_small(known), key)).groupBy("anomaly").agg(
        F.count(F.when(F.col("_good") != 1, 1)).alias("bad"), F.count(F.when(F.col("_good") == 1, 1)).alias("good"))
    found = labelled.toPandas().sort_values("anomaly")  # one row for each score of four decimals
    limit = threshold(*(found[c].to_numpy() for c in ("anomaly", "bad", "good")))
    return scored(add_statistics(df, text)).drop("_shares").withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))

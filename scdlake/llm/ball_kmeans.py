"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks are found by ball k-means. The parts nearest to an entry form its
ball. Half the distance to another entry is as far as a part can lie from its
own and still be nearest to it; so only entries within twice the ball's radius
are neighbours, the parts in the core of the ball keep their entry without
another comparison, and a part further out is compared with the neighbours that
its ring leaves open. All numbers are integers, so no comparison is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scdlake.session import scratch_path

#: Steps per unit of a component, and the largest integer that a component becomes.
SCALE, LARGEST = 1024, 1 << 25
#: Vectors that a task compares at a time.
ROWS = 1 << 15


def squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to each row of ``y``, exact for integers up to ``LARGEST``."""
    small = max(np.abs(x).max(initial=0), np.abs(y).max(initial=0)) < 1 << 20
    x, y = (z.astype(np.float64 if small else np.int64) for z in (x, y))  # doubles are exact here, and much faster
    return ((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)).astype(np.int64)


def nearest_entries(points: np.ndarray, own: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` to each point, the first of several, and its squared distance.

    ``own`` is an entry for each point to begin with; the nearer, the less work.
    """
    apart = squares(book, book)
    nearest, least = own.copy(), np.empty(len(points), np.int64)
    order = np.argsort(own, kind="stable")
    edges = np.searchsorted(own[order], np.arange(len(book) + 1))
    for entry in np.flatnonzero(np.diff(edges)):
        ball = order[edges[entry]:edges[entry + 1]]
        away = squares(points[ball], book[entry:entry + 1])[:, 0]
        radius = away.max()
        others = np.argsort(apart[entry], kind="stable")
        others = others[(others != entry) & (apart[entry, others] <= 4 * radius)]
        ring = np.searchsorted(apart[entry, others], 4 * away, "right")  # none in the core of the ball
        best, found, low, width = away, np.full(len(ball), entry), 0, 8
        while (open_ := np.flatnonzero(ring > low)).size:
            near = np.sort(others[low:low + width])
            distance = squares(points[ball[open_]], book[near])
            at = distance.argmin(axis=1)
            shorter, candidate = distance[np.arange(len(at)), at], near[at]
            closer = (shorter < best[open_]) | ((shorter == best[open_]) & (candidate < found[open_]))
            best[open_[closer]], found[open_[closer]] = shorter[closer], candidate[closer]
            low, width = low + width, 2 * width
        nearest[ball], least[ball] = found, best
    return nearest, least


def in_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of the batches, about ``rows`` at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def assign(points: DataFrame, books: np.ndarray) -> DataFrame:
    """Give each vector its nearest entries of ``books`` (part, entry, component).

    Sets ``code`` (a byte for each part) and ``error`` (squared distance). After
    its vectors, each task adds the sums of the parts at every entry: rows with
    ``part``, ``entry``, ``count`` and ``sums``, which are null for vectors.
    """
    parts, entries, width = books.shape
    extra = [("part", T.IntegerType()), ("entry", T.IntegerType()), ("count", T.LongType()), ("sums", T.ArrayType(T.LongType()))]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in points.schema] + [T.StructField(*x) for x in extra])
    names = points.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        types = None
        for table in in_groups(batches, ROWS):
            types = table.schema
            vectors = np.asarray(table["_v"].combine_chunks().flatten(), np.int64).reshape(table.num_rows, parts, width)
            codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
            error = np.zeros(table.num_rows, np.int64)
            for p in range(parts):
                codes[:, p], away = nearest_entries(vectors[:, p], codes[:, p], books[p])
                error += away
                np.add.at(sums[p], codes[:, p], vectors[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=entries)
            coded = pa.array([bytes(row) for row in codes.astype(np.uint8)], pa.binary())
            columns = {n: table[n] for n in names} | {"code": coded, "error": pa.array(error)}
            nothing = [pa.nulls(table.num_rows, t) for t in (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))]
            yield from pa.table([*columns.values(), *nothing], names=schema.names).to_batches()
        if types is not None:
            p, e = np.nonzero(counts)
            blank = [pa.nulls(len(p), types.field(n).type) for n in names]
            yield from pa.table([*blank, pa.array(p, pa.int32()), pa.array(e, pa.int32()), pa.array(counts[p, e]), pa.array(
                list(sums[p, e]), pa.list_(pa.int64()))], names=schema.names).to_batches()

    return points.mapInArrow(run, schema)


def centred(sums: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; entries without parts stay."""
    out = books.copy()
    totals = sums.select("part", "entry", "count", F.posexplode("sums").alias("place", "sum")).groupBy("part", "entry", "place").agg(
        F.sum("sum").alias("sum"), F.sum("count").alias("count"))
    for row in totals.collect():  # as many rows as the codebooks have components
        out[row["part"], row["entry"], row["place"]] = row["sum"] // row["count"]
    return out


def compress_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    The table has the other columns of ``df`` with ``code`` (binary, the number
    of an entry for each part) and ``error`` (squared distance to the coded
    vector). Components count in steps of 1/1024, rounded down, up to 32768
    either way. Codebooks begin with the vectors of the smallest keys; ``rounds``
    times, vectors are assigned and entries moved. Vectors that are null or hold
    nulls or numbers that are not finite are left out, and so are those of
    another length than the first one's. With fewer vectors than ``entries``
    each is an entry. Rows that repeat a key count each; rows without one come
    last. An empty table gives no rows and codebooks without entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    kept = [F.col(f"`{c}`") for c in df.columns if c not in (vector, "code", "error")]
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    step = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int")
    points = df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(
        *kept, F.transform(vector, step).alias("_v"), F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error"))
    first = points.orderBy(F.col(key).asc_nulls_last(), "_v").select("_v").limit(entries).collect()
    if not first:
        return points.drop("_v"), np.zeros((parts, 0, 0), np.int64)
    width = len(first[0]["_v"])
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    points = points.where(F.size("_v") == width)
    books = np.array([row["_v"] for row in first if len(row["_v"]) == width], np.int64)
    books = np.ascontiguousarray(books.reshape(len(books), parts, -1).swapaxes(0, 1))
    for last in [False] * rounds + [True]:
        path = scratch_path(df.sparkSession, "codes")
        assign(points, books).write.parquet(path)
        stored = df.sparkSession.read.parquet(path)
        points = stored.where("part is null").select(points.columns)
        if not last:
            books = centred(stored.where("part is not null"), books)
    return points.drop("_v"), books

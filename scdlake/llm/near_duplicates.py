"""Groups of near-duplicate documents by SuperMinHash signatures.

A signature holds, for each of its slots, the least rank that any shingle of
the document gives the slot. Each shingle ranks all slots by a random
permutation of its own, so its ranks differ from slot to slot, which makes the
estimate of the similarity steadier than independent hashes do. Ranks come in
ascending order, and a document is finished once no later one can be the least.

Documents that agree in a band of slots meet in a bucket and are compared on
their whole texts. Equal shingle sets count as one document from the start. In
a small bucket every two documents are compared. In a large one each is compared
with the document that lies in the largest buckets, as the text that the others
were made from does. Most of the bucket is one group then. Each document outside
that group is compared with all others of the bucket, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scdlake.llm.components import components
from scdlake.llm.words import add_columns, gram_hashes, mix, release_memory, texts, word_hashes
from scdlake.operators.joins import broadcast_if_small
from scdlake.session import stage

#: Slots of a signature, and slots of a band. Two sets of similarity 0.8 share
#: no band with a probability of 2e-7.
SLOTS, BAND = 120, 4
#: Largest bucket in which every two documents are compared.
SMALL_BUCKET = 48
#: Pairs of texts that a task compares at a time.
PAIRS = 500
#: Shingles on either side of a block of a large bucket.
BLOCK_SHINGLES = 1 << 20


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words, A-Z in lower case; of fewer words, one hash for all."""
    words = word_hashes(text.lower())
    return np.unique(gram_hashes(words, min(n, len(words)))) if len(words) else words


def super_min_hash(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` least ranks for each set of 64-bit hashes; infinite for an empty set."""
    least = np.full((len(sets), slots), np.inf)
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(items), 1))
    for rank in range(slots):
        if not len(items):
            break
        drawn = mix(items + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        swap = rank + ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(slots - rank)).astype(np.int64)
        every = np.arange(len(items))
        slot = order[every, swap]
        order[every, swap] = order[:, rank]
        np.minimum.at(least.reshape(-1), doc * slots + slot, rank + (drawn >> np.uint64(32)) / 2.0**32)
        open_ = (least.max(axis=1) > rank + 1)[doc]
        items, doc, order = items[open_], doc[open_], order[open_]
    return least


def band_keys(signatures: np.ndarray, band: int = BAND) -> np.ndarray:
    """A 64-bit key for each band of each signature; bands have keys of their own."""
    bits = mix(np.ascontiguousarray(signatures).view(np.uint64)).reshape(len(signatures), -1, band)
    keys = np.zeros(bits.shape[:2], np.uint64)
    for i in range(band):
        keys = mix(keys * np.uint64(31) + bits[:, :, i])
    return mix(keys + np.arange(keys.shape[1], dtype=np.uint64))


def add_signatures(df: DataFrame, text: str, words: int) -> DataFrame:
    """Append ``_n`` (size of the shingle set), ``_set`` (its 128-bit hash, null if empty) and ``_bands``."""

    def compute(column: pa.Array) -> list[pa.Array]:
        sets = [shingles(x, words) for x in texts(column)]
        keys = [np.array([s.sum(), mix(s ^ np.uint64(0x5555)).sum()]).tobytes() if len(s) else None for s in sets]
        bands = band_keys(super_min_hash(sets)).astype(np.int64)
        ends = pa.array(np.arange(len(sets) + 1) * bands.shape[1], pa.int32())
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(ends, pa.array(bands.reshape(-1)))]

    return add_columns(df, text, T.StructType([
        T.StructField("_n", T.LongType()), T.StructField("_set", T.BinaryType()),
        T.StructField("_bands", T.ArrayType(T.LongType()))]), compute)


def shared_buckets(bands: DataFrame) -> DataFrame:
    """The rows of ``bucket`` and ``doc`` whose bucket holds more than one document, with its ``size``."""
    sizes = bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return stage(bands.join(sizes, "bucket"), "buckets")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` to compare first, from shared buckets; their number follows the number of rows."""
    weights = shared.groupBy("doc").agg(F.sum("size").alias("weight"))
    large = shared.where(F.col("size") > SMALL_BUCKET)
    centres = large.join(weights, "doc").groupBy("bucket").agg(F.max(F.struct("weight", -F.col("doc"))).alias("top"))
    starred = large.join(centres.select("bucket", (-F.col("top.col2")).alias("centre")), "bucket").select(
        F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b"))
    small = shared.where(F.col("size") <= SMALL_BUCKET)
    met = small.select("bucket", F.col("doc").alias("a")).join(small.select("bucket", F.col("doc").alias("b")), "bucket")
    return starred.union(met.select("a", "b")).where("a < b").distinct()


def of_like_size(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are not too different in size to be similar; ``n`` is a ``doc``'s largest, ``least`` its smallest."""
    a, b = (sizes.select(F.col("doc").alias(x), F.col("n").alias(f"n_{x}"), F.col("least").alias(f"least_{x}")) for x in "ab")
    alike = (100 * F.col("n_a") >= percent * F.col("least_b")) & (100 * F.col("n_b") >= percent * F.col("least_a"))
    return pairs.join(a, "a").join(b, "b").where(alike).select("a", "b")


def bodies_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents with a ``doc`` in ``wanted``; others stay out of all shuffles while that list is short."""
    return documents.join(broadcast_if_small(stage(wanted.select("doc").distinct(), "wanted")), "doc", "left_semi")


def similar(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole texts have at least ``percent`` % of their shingles in common."""
    pairs = stage(pairs, "pairs")
    compared = bodies_of(documents, pairs.select(F.col("a").alias("doc")).union(pairs.select("b")))
    a, b = (compared.select(F.col("doc").alias(x), F.col("body").alias(f"text_{x}")) for x in "ab")

    def links(batch):
        known: dict[bytes, np.ndarray] = {}
        keep = []
        for x, y in zip(texts(batch.column("text_a")), texts(batch.column("text_b"))):
            s, t = (known[z] if z in known else known.setdefault(z, shingles(z, words)) for z in (x, y))
            both = np.concatenate([s, t])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            keep.append(len(both) > 0 and 100 * common >= percent * (len(both) - common))
        return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def compare(batches):
        try:
            for batch in batches:
                for i in range(0, batch.num_rows, PAIRS):
                    yield links(batch.slice(i, PAIRS))
        finally:
            release_memory()

    return pairs.join(a, "a").join(b, "b").mapInArrow(compare, "a long, b long")


def split_buckets(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the large buckets that hold several groups: ``bucket``, ``doc``, ``group`` and ``apart``.

    ``groups`` has the ``component`` of each linked ``node``. ``apart`` marks
    the documents outside the bucket's largest group.
    """
    large = shared.where(F.col("size") > SMALL_BUCKET).join(groups, F.col("doc") == F.col("node"), "left").select(
        "bucket", "doc", F.coalesce("component", "doc").alias("group"))
    main = large.groupBy("bucket", "group").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "group")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    return large.join(main, "bucket").select("bucket", "doc", "group", (F.col("group") != F.col("main.group")).alias("apart"))


def place_in_blocks(rows: DataFrame) -> DataFrame:
    """Lay each bucket out as a grid: documents that stand apart choose a row of blocks, all choose a column.

    ``rows`` adds the size ``n`` of each shingle set. Every document that
    stands apart meets every document of its bucket in one block, as ``asks``.
    """
    def blocks(size):
        return F.greatest(F.lit(1), F.ceil(F.sum(size) / BLOCK_SHINGLES)).cast("int")

    grid = rows.groupBy("bucket").agg(
        blocks(F.when(F.col("apart"), F.col("n")).otherwise(0)).alias("down"), blocks(F.col("n")).alias("across"))
    placed = rows.join(grid, "bucket").withColumn("place", F.xxhash64("doc"))
    asking = placed.where("apart").select(
        "bucket", "doc", "group", F.lit(True).alias("asks"), F.pmod("place", "down").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("across") - 1)).alias("j"))
    asked = placed.select(
        "bucket", "doc", "group", F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.col("down") - 1)).alias("i"), F.pmod("place", "across").cast("int").alias("j"))
    return asking.union(asked)


def links_in_block(sets: list[np.ndarray], groups: np.ndarray, asks: np.ndarray, percent: int) -> set[tuple[int, int]]:
    """Pairs of groups that a set that asks and one that is asked link; both must be sets of hashes that are not empty."""
    sizes = np.array([len(s) for s in sets])
    asked = np.flatnonzero(~asks)
    asked = asked[np.argsort(sizes[asked], kind="stable")]
    _, items = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(items, np.cumsum(sizes)[:-1])
    n, stock = sizes[asked], np.concatenate([parts[k] for k in asked])
    starts = np.concatenate([[0], np.cumsum(n)])
    own, found = np.zeros(len(items), np.int32), set()
    for k in np.flatnonzero(asks):
        low = np.searchsorted(100 * n, percent * sizes[k])
        high = np.searchsorted(percent * n, 100 * sizes[k], "right")
        if low < high:
            own[parts[k]] = 1
            common = np.add.reduceat(own[stock[starts[low]:starts[high]]], starts[low:high] - starts[low])
            own[parts[k]] = 0
            near = 100 * common >= percent * (sizes[k] + n[low:high] - common)
            found.update((int(groups[k]), int(g)) for g in np.unique(groups[asked[low:high][near]]) if g != groups[k])
    return found


def links_between_groups(
    shared: DataFrame, groups: DataFrame, sizes: DataFrame, documents: DataFrame, words: int, percent: int,
) -> DataFrame:
    """Pairs ``a``, ``b`` of groups that two similar documents of one large bucket link."""
    rows = stage(split_buckets(shared, groups).join(sizes, "doc"), "blocks")
    blocks = place_in_blocks(rows)

    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array([shingles(x, words).view(np.int64) for x in texts(column)], pa.list_(pa.int64()))]

    def compare(block: pa.Table) -> pa.Table:
        sets = [np.asarray(x.values).view(np.uint64) for x in block.column("set")]
        full = np.array([len(s) > 0 for s in sets])
        asks, group = (np.asarray(block.column(c))[full] for c in ("asks", "group"))
        found = links_in_block([s for s in sets if len(s)], group, asks, percent) if asks.any() and not asks.all() else ()
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    sets = add_columns(
        bodies_of(documents, rows), "body",
        T.StructType([T.StructField("set", T.ArrayType(T.LongType()))]), compute).drop("body")
    return blocks.join(sets, "doc").groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def group_near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` %.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key that a
    chain of links leads to, the row's own included) and ``kept`` (whether that
    is the row itself) for every row. Texts without words, null and empty ones
    too, are linked with nothing. Rows that repeat a key share its group. A row
    without a key has no id to offer; it is kept where no row with one is equal.
    """
    documents = df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("body"))
    signed = stage(add_signatures(documents, "body", words).drop("body"), "signatures")
    sizes = signed.where("_n > 0").groupBy("doc").agg(F.max("_n").alias("n"), F.min("_n").alias("least"))
    classes = signed.where("_n > 0").groupBy("_set").agg(F.min("doc").alias("first"))
    firsts = signed.where("_n > 0").join(classes.select(F.col("first").alias("doc")), "doc", "left_semi")
    bands = firsts.select("doc", F.explode("_bands").alias("bucket")).distinct()
    shared = shared_buckets(bands)
    groups = components(similar(of_like_size(candidate_pairs(shared), sizes, percent), documents, words, percent))
    joined = components(links_between_groups(shared, groups, sizes, documents, words, percent)).select(
        F.col("node").alias("_part"), F.col("component").alias("_whole"))
    merged = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("_set").alias("_class"), F.coalesce("component", "first").alias("_part")
    ).join(joined, "_part", "left").select("_class", F.coalesce("_whole", "_part").alias("_group"))
    component = F.coalesce("_group", "doc")
    return signed.join(merged, F.col("_set") == F.col("_class"), "left").select(
        F.col("doc").alias(key), F.col("_n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc") == component, component.isNull()).alias("kept"))

"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and the stream is cut
into blocks of equal length. Slots of the mix are points of a golden-ratio
sequence: the stretch of the unit interval that belongs to a source, as long as
its share, tells which slots it fills. Any run of slots therefore holds the
sources close to their shares. The slots of a source take its blocks in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scdlake.session import pin

#: Words of a block of a large source, and the fewest blocks that a smaller one is cut into.
BLOCK_WORDS, FEWEST_BLOCKS = 1024, 256
#: Most often that a document may be taken, and the size of the mix against that of all documents.
MOST_REPEATS, MIX_SHARE = 2, 1.5
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Runs of a source's shuffled documents, and of slots, that are summed apart and then joined up.
RUNS, SLOT_RUN = 1 << 14, 1 << 16
#: Stretches of the unit interval in which points look for their source.
BINS = 1 << 12
#: The golden ratio's share of 2**31: multiples of it, modulo 2**31, spread evenly.
GOLDEN, CIRCLE = 1327217885, 1 << 31


def count_words(text: Column) -> Column:
    """Words of a text: runs of anything but space, tab and the line ends up to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target words of each source from its size.

    ``sizes`` has one row per source (``source``, ``source_size``). A source
    gets words by weight, but no more than ``MOST_REPEATS`` times its size;
    what it leaves goes to the others by weight. Sorted by how soon they are
    full, the full ones come first: running sums find where they end.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    soonest = Window.orderBy("_full", F.col("source").asc_nulls_last())
    until, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (MIX_SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("_most").over(until), F.lit(0))) / F.sum("_weight").over(after)
    rows = sizes.withColumn("_weight", F.array(*map(F.lit, weights))[place].cast("double"))
    rows = rows.withColumn("_most", (MOST_REPEATS * F.col("source_size")).cast("double"))
    rows = rows.withColumn("_full", F.col("_most") / F.col("_weight")).withColumn("_level", level)
    shared = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(every)["_level"]
    target = F.least(F.col("_most"), F.col("_weight") * F.coalesce(shared, F.lit(float("inf"))))
    return rows.select("source", "source_size", target.alias("target"))


def schedule(targets: DataFrame) -> DataFrame:
    """The mix: one row per slot, with the source and the block that fill it.

    ``targets`` has ``_length``, the words of a source's blocks. The rows can
    be read in slot order as the order of training.
    """
    wanted = F.col("target") / F.col("_length")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ends = targets.where("target > 0").select(
        "source", F.ceil(F.col("source_size") / F.col("_length")).alias("_blocks"),
        F.sum(wanted).over(order).alias("_end"), wanted.alias("_wanted"), F.sum(wanted).over(Window.partitionBy()).alias("_all"))
    total = ends.agg(F.max("_all")).first()[0] or 0
    stretches = ends.select(
        "source", "_blocks", ((F.col("_end") - F.col("_wanted")) / F.col("_all")).alias("_from"),
        F.when(F.col("_end") >= F.col("_all"), 2.0).otherwise(F.col("_end") / F.col("_all")).alias("_to"))
    first, last = F.floor(F.col("_from") * BINS), F.least(F.floor(F.col("_to") * BINS), F.lit(BINS - 1))
    stretches = stretches.withColumn("_bin", F.explode(F.sequence(first, last)))
    point = (F.pmod(F.col("id"), F.lit(CIRCLE)) * GOLDEN % CIRCLE + 0.5) / CIRCLE
    slots = targets.sparkSession.range(round(total)).select(F.col("id").alias("slot"), point.alias("_point"))
    slots = slots.withColumn("_bin", F.floor(F.col("_point") * BINS)).join(stretches, "_bin").where(
        "_point >= _from and _point < _to").withColumn("_run", F.floor(F.col("slot") / SLOT_RUN))
    runs = slots.groupBy("source", "_run").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        F.col("source").alias("_s"), F.col("_run").alias("_r"), "_before")
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("source", "_run").orderBy("slot")) - 1
    ranked = slots.join(runs, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_run") == F.col("_r"))).withColumn("_rank", rank)
    return ranked.where(F.col("_rank") < MOST_REPEATS * F.col("_blocks")).select(
        "slot", "source", (F.col("_rank") % F.col("_blocks")).alias("block"))


def mix_sources(
    df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", shuffle: tuple[str, ...] = (),
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``key``, ``size``, ``source``, ``source_size``, ``target`` and
    ``taken`` for every row of ``df``; rows that repeat a key count by
    themselves. A null text has no words, and null is a source like any other.
    The shuffle is a hash of the columns ``shuffle``, or else of the key, so
    reruns agree.
    """
    rows = pin(df.select(
        F.col(key).alias("_key"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"),
        F.xxhash64(F.lit(17), *(shuffle or (key,))).alias("_order"), F.monotonically_increasing_id().alias("_row")))
    length = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.col("source_size") / FEWEST_BLOCKS)))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumn("_length", length)
    times = schedule(targets).groupBy("source", "block").agg(F.count("*").alias("_times"))

    rows = rows.withColumn("_run", F.pmod(F.shiftright("_order", 40), F.lit(RUNS)))
    sums = rows.groupBy("source", "_run").agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).select(
        F.col("source").alias("_s"), F.col("_run").alias("_r"), "_before")
    within = Window.partitionBy("source", "_run").orderBy("_order", "_row").rowsBetween(Window.unboundedPreceding, -1)
    laid = rows.join(sums, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_run") == F.col("_r"))).withColumn(
        "_start", F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    laid = laid.drop("_s", "_r").join(
        targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")

    end = F.col("_start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("_start") / F.col("_length")), F.floor((end - 1) / F.col("_length")))
    cut = laid.where("size > 0").withColumn("block", F.explode(blocks))
    overlap = F.least(end, (F.col("block") + 1) * F.col("_length")) - F.greatest(F.col("_start"), F.col("block") * F.col("_length"))
    times = times.select(F.col("source").alias("_s"), F.col("block").alias("_b"), "_times")
    taken = cut.withColumn("_words", overlap).join(times, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b"))).groupBy(
        F.col("_row").alias("_taken_row")).agg(F.sum(F.col("_words") * F.col("_times")).alias("taken"))
    return laid.join(taken, F.col("_row") == F.col("_taken_row"), "left").select(
        F.col("_key").alias(key), "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))

"""Neighbours within an ordered key, without putting a hot key in one task.

``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a third of the rows would hold a third of the job.  Here each key is
cut into buckets by an order-preserving bucket column (for example the first
sort key, or ``surrogate_key // n``).  The neighbour is taken inside the
bucket by a window over ``(key, bucket)``; at bucket edges it comes from a
small table with one row per bucket (its first or last row), whose own window
over the key holds one row per bucket, not per event.  Both windows and the
join share one hash partitioning on the ``(key, bucket)`` struct, so the big
side is shuffled once.  NULL keys and NULL buckets are ordinary groups: the
struct compares NULL fields as equal.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "_seq_group"

# Rows per bucket when a sequence is ordered by a gapless row number: the
# numbers of one key are contiguous, so no bucket holds more rows than this.
SURROGATE_BUCKET = 1 << 20


def neighbour(
    df: DataFrame,
    key: list[str],
    bucket: Column | str,
    order: list[str],
    values: list[str],
    direction: str = "next",
    prefix: str | None = None,
    pin: bool = False,
) -> DataFrame:
    """Add the ``values`` of the next (or previous) row of the same ``key``.

    Rows of a key are ordered by ``bucket`` and then ``order`` (both
    ascending, NULLs last); ``bucket`` must not decrease along that order.
    New columns are ``<prefix><value>`` plus ``<prefix>exists`` (true when
    there is such a row).  ``prefix`` defaults to ``next_`` or ``prev_``.

    The bucket edges are taken from the windowed rows.  With ``pin`` the
    windowed rows are kept with a reliable checkpoint, which keeps their hash
    partitioning: the input (for example freshly parsed JSON) is then
    computed once, the edges are read from the checkpoint and the join does
    not shuffle the big side again.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction is 'next' or 'prev'")
    prefix = prefix or ("next_" if direction == "next" else "prev_")
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    df = df.withColumn("_seq_bucket", b)
    df = df.withColumn(_GROUP, F.struct(*[F.col(k) for k in key], F.col("_seq_bucket")))

    in_bucket = Window.partitionBy(_GROUP).orderBy(*[F.col(o).asc_nulls_last() for o in order])
    shift = F.lead if direction == "next" else F.lag
    probe = F.struct(F.lit(True).alias("exists"), *[F.col(v) for v in values])
    windowed = (
        df.withColumn("_seq_in", shift(probe, 1).over(in_bucket))
        # The bucket's first row (for "next") or last row (for "prev"): the
        # successor of the previous bucket or the predecessor of the next.
        .withColumn("_seq_edge_row", shift(F.lit(1), -1).over(in_bucket).isNull())
    )
    if pin:
        from scdlake.session import pin as pin_rows

        windowed = pin_rows(windowed)

    edges = windowed.where("_seq_edge_row").select(*key, "_seq_bucket", probe.alias("_seq_edge"))
    across = Window.partitionBy(*key).orderBy(F.col("_seq_bucket").asc_nulls_last())
    edges = edges.select(
        F.struct(*[F.col(k) for k in key], F.col("_seq_bucket")).alias(_GROUP),
        shift("_seq_edge", 1).over(across).alias("_seq_across"),
    )

    joined = windowed.join(edges, on=_GROUP, how="left")
    found = F.coalesce(F.col("_seq_in"), F.col("_seq_across"))
    hidden = (_GROUP, "_seq_bucket", "_seq_in", "_seq_edge_row")
    return joined.select(
        *[F.col(c) for c in df.columns if c not in hidden],
        F.coalesce(found["exists"], F.lit(False)).alias(prefix + "exists"),
        *[found[v].alias(prefix + v) for v in values],
    )


def carry_forward(
    df: DataFrame,
    key: list[str],
    bucket: Column | str,
    order: list[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` at or before each row of the
    same ``key`` (in ``bucket``, ``order`` order), NULL when there is none.

    Same layout as ``neighbour``: a running maximum inside each bucket, and
    for rows before the bucket's first value, the last value of an earlier
    bucket from a table with one row per bucket.  ``value`` must not
    decrease along the order (for example the row number of a run start).
    """
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    df = df.withColumn("_seq_bucket", b)
    df = df.withColumn(_GROUP, F.struct(*[F.col(k) for k in key], F.col("_seq_bucket")))
    ordered = Window.partitionBy(_GROUP).orderBy(*[F.col(o).asc_nulls_last() for o in order])
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    windowed = (
        df.withColumn("_seq_in", F.max(value).over(upto))
        .withColumn("_seq_last", F.max(value).over(whole))
        .withColumn("_seq_edge_row", F.lag(F.lit(1)).over(ordered).isNull())
    )
    edges = windowed.where("_seq_edge_row").select(*key, "_seq_bucket", "_seq_last")
    before = (
        Window.partitionBy(*key)
        .orderBy(F.col("_seq_bucket").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    edges = edges.select(
        F.struct(*[F.col(k) for k in key], F.col("_seq_bucket")).alias(_GROUP),
        F.max("_seq_last").over(before).alias("_seq_across"),
    )
    joined = windowed.join(edges, on=_GROUP, how="left")
    hidden = (_GROUP, "_seq_bucket", "_seq_in", "_seq_last", "_seq_edge_row")
    return joined.select(
        *[F.col(c) for c in df.columns if c not in hidden],
        F.coalesce(F.col("_seq_in"), F.col("_seq_across")).alias(name),
    )


def number_rows(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` (gapless), without a single-partition
    window.

    The rows are range-partitioned and sorted on ``order``, each row takes its
    position inside its partition, and the result is pinned with a reliable
    checkpoint (range bounds are sampled, so recomputing could move rows).
    The per-partition row counts - one number per partition, a bounded list -
    become offsets inside a literal array.  The output stays range-partitioned
    and sorted, ready to be written in key order.
    """
    from scdlake.session import pin as pin_rows

    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges, which keeps the global order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_row_in_part", F.monotonically_increasing_id())
    )
    pinned = pin_rows(ordered)
    part = F.shiftright(F.col("_row_in_part"), 33)
    counts = dict(
        (r[0], r[1]) for r in pinned.groupBy(part.alias("p")).count().collect()
    )
    size = (max(counts) + 1) if counts else 1
    offsets, running = [], 0
    for p in range(size):
        offsets.append(running)
        running += counts.get(p, 0)
    local = F.col("_row_in_part").bitwiseAND(F.lit((1 << 33) - 1))
    # One string literal, folded into a constant array by the optimizer.
    table = F.from_json(F.lit("[" + ",".join(map(str, offsets)) + "]"), "array<bigint>")
    key = F.get(table, part.cast("int")) + local + 1
    cols = [c for c in pinned.columns if c != "_row_in_part"]
    return pinned.select(key.alias(name), *cols)


# Least rows for which another task is worth while, sampled rows for each part,
# and parts that one comparison rules out when a row's part is looked up.
LEAST_ROWS, SAMPLED_ROWS, STEP = 1 << 13, 64, 16


def _nulls_last(columns: list[str]) -> list[Column]:
    """Struct fields that compare as the columns sort, NULL after all values."""
    return [f for c in columns for f in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))]


def order_parts(df: DataFrame, columns: list[str], rows: int) -> tuple[DataFrame, int]:
    """Add ``_part``: cuts the order of ``columns`` (text and whole numbers) into parts of about ``rows`` rows.

    The cuts are drawn from a sample, but then fixed, so a row's part is the same
    each time it is computed. Returns the number of parts too.
    """
    n = df.count()
    parts = max(-(-n // rows), min(df.sparkSession.sparkContext.defaultParallelism, n // LEAST_ROWS), 1)
    at = df.select(F.struct(*_nulls_last(columns)).alias("at"))
    cuts = []
    if parts > 1:
        drawn = at.sample(min(1.0, parts * SAMPLED_ROWS / n), seed=1).agg(F.to_json(F.sort_array(F.collect_list("at")))).first()[0]
        drawn = json.loads(drawn)
        cuts = [drawn[i * len(drawn) // parts] for i in range(1, parts) if drawn]
    if not cuts:
        return df.withColumn("_part", F.lit(0)), 1
    kind = f"array<{at.schema['at'].dataType.simpleString()}>"
    fine, coarse = (F.from_json(F.lit(json.dumps(c)), kind) for c in (cuts, cuts[::STEP]))
    upto = lambda some: F.size(F.filter(some, lambda cut: cut <= F.col("_at")))
    first = F.greatest(F.col("_from") - 1, F.lit(0)) * STEP
    placed = df.withColumn("_at", F.struct(*_nulls_last(columns))).withColumn("_from", upto(coarse))
    return placed.withColumn("_part", first + upto(F.slice(fine, first + 1, F.lit(STEP)))).drop("_at", "_from"), len(cuts) + 1


def number_and_link(df: DataFrame, key: str, order: list[str], value: str, name: str, rows: int,
                    split: int = 3, counted: Column | None = None) -> DataFrame:
    """Number rows 1..N by ``key`` and ``order`` (NULLs last) as ``name`` and add ``next_<value>``, that of the key's next row.

    Rows are moved once, to tasks that each hold one part of the order, of about
    ``rows`` rows whatever their keys; a table with one row for each part has the
    rows before it and the first row after it. The result stays in order. ``df``
    is read three times, so it should be stored. Parts are cut by the key and the
    first ``split`` columns of the order. With ``counted``, only rows where it is
    not NULL are counted.
    """
    counted = F.lit(1) if counted is None else counted
    placed, parts = order_parts(df, [key, *order[:split]], rows)
    first = F.min(F.struct(*_nulls_last([key, *order]), F.col(value).alias("_value")))
    each, by_part = placed.groupBy("_part").agg(F.count(counted).alias("n"), first.alias("first")), Window.orderBy("_part")
    edges = each.select(
        "_part", F.coalesce(F.sum("n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead(F.struct(F.col(f"first.{key}").alias("key"), F.col("first._value").alias("value"))).over(by_part).alias("_after"))
    ordered = Window.partitionBy("_part").orderBy(*[F.col(c).asc_nulls_last() for c in (key, *order)])
    linked = placed.repartitionById(parts, F.col("_part")).withColumns({
        "_count": F.count(counted).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_next": F.lead(F.struct(F.col(key).alias("key"), F.col(value).alias("value"))).over(ordered),
    }).join(F.broadcast(edges), "_part", "left")
    after = F.coalesce("_next", "_after")
    return linked.select(*df.columns, (F.col("_before") + F.col("_count")).alias(name),
                         F.when(after["key"].eqNullSafe(F.col(key)), after["value"]).alias(f"next_{value}"))

"""Merging new events into a current-state table, and a key's state after each load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scdlake.operators.joins import broadcast_if_small
from scdlake.operators.sequence import neighbour


def version_rank() -> Column:
    """Order of versions of one key as a struct for ``max_by``: sort keys as
    numbers, then uuid; NULL ranks above every value, as in the history."""
    parts = []
    for c in ("sort_key_1", "sort_key_2", "uuid"):
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def latest_versions(changes: DataFrame, columns: list[str], key: str = "_id") -> DataFrame:
    """The greatest version of every non-NULL key, deletes included (as
    tombstones), with ``columns``.  A partial ``max_by`` aggregate, so a busy
    key is reduced before the shuffle."""
    keep = list(dict.fromkeys(["sort_key_1", "sort_key_2", "uuid", "is_deleted", *columns]))
    return (
        changes.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*keep), version_rank()).alias("v"))
        .select(key, "v.*")
    )


def merge_state(state: DataFrame, batch: DataFrame, columns: list[str], key: str = "_id") -> DataFrame:
    """Merge a batch of typed change rows into a state with tombstones: a key
    keeps its greatest version, so a late older event never overwrites a
    newer one, and a delete followed by an insert brings the key back."""
    incoming = latest_versions(batch, columns, key)
    both = state.select(*incoming.columns).unionByName(incoming)
    return latest_versions(both, columns, key)


def published_state(state: DataFrame) -> DataFrame:
    """Keys whose greatest version is not a delete."""
    return state.where(~F.coalesce(F.col("is_deleted"), F.lit(False)))


def status_per_load(changes: DataFrame, load: str = "load", key: str = "_id") -> DataFrame:
    """Whether each key has a current version after each of its loads.

    ``changes`` are typed change rows (with the history's ``_tiebreak``) and a
    ``load`` index: 0 for rows loaded before, then 1, 2, ... in load order.
    For every key and every load that brought it events, ``current`` tells
    whether the history rebuilt from all rows with a load index up to that
    one has a current version of the key.

    A key is current when its greatest version is not a delete, or when some
    version that is not a delete is followed by a version without a time.
    The first part is a running ``max_by`` over the key's loads (at most one
    row per load, never per event).  The second part is evaluated only for
    keys that have versions without a time, at the loads where the first part
    is false, by rebuilding those keys' sequences as of each such load.
    """
    rows = changes.where(F.col(key).isNotNull())
    rank_parts = []
    for c in ("sort_key_1", "sort_key_2", "uuid", "source_ts", "_tiebreak"):
        rank_parts += [F.col(c).isNull(), F.col(c)]
    rank = F.struct(*rank_parts)
    newest = rows.groupBy(key, load).agg(F.max_by(F.col("is_deleted"), rank).alias("_d"),
                                         F.max(rank).alias("_v"))
    upto = Window.partitionBy(key).orderBy(load).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = newest.withColumn("_top", F.max_by(F.col("_d"), F.col("_v")).over(upto))
    newest = newest.withColumn("last_ok", F.coalesce(F.col("_top") == F.lit(False), F.lit(False)))

    untimed_keys = broadcast_if_small(rows.where(F.col("source_ts").isNull()).select(key).distinct())
    open_points = newest.where(~F.col("last_ok")).join(untimed_keys, key).select(key, F.col(load).alias("_at"))
    present = rows.join(broadcast_if_small(open_points), key).where(F.col(load) <= F.col("_at"))
    order = ["sort_key_1", "sort_key_2", "uuid", "source_ts", "_tiebreak"]
    # Order-preserving blocks of a key's versions, NULLs last.
    block = F.struct(F.col("sort_key_1").isNull(), "sort_key_1", F.col("sort_key_2").isNull(), F.floor(F.col("sort_key_2") / 1024))
    seq = neighbour(present, key=[key, "_at"], bucket=block, order=order,
                    values=["source_ts"], direction="next")
    inner = seq.where(
        (F.col("is_deleted") == F.lit(False)) & F.col("next_exists") & F.col("next_source_ts").isNull()
    ).select(key, F.col("_at").alias(load)).distinct().withColumn("inner_ok", F.lit(True))
    out = newest.join(inner, [key, load], "left")
    return out.select(key, load, (F.col("last_ok") | F.coalesce(F.col("inner_ok"), F.lit(False))).alias("current"))


def current_keys_per_load(status: DataFrame, load: str = "load", key: str = "_id") -> DataFrame:
    """Number of keys with a current version after every load index present
    in ``status``: a cumulative sum of status changes, one row per load."""
    prev = Window.partitionBy(key).orderBy(load)
    s = status.withColumn("_was", F.coalesce(F.lag("current").over(prev), F.lit(False)))
    delta = (F.col("current").cast("int") - F.col("_was").cast("int"))
    per_load = s.groupBy(load).agg(F.sum(delta).alias("_delta"))
    running = Window.orderBy(load).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_load.select(load, F.sum("_delta").over(running).cast("bigint").alias("current_users"))

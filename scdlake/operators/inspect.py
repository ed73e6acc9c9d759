"""Questions about the history itself: snapshots, anomalies, version counts.

Per-key questions are answered with aggregates (partial aggregation before
the shuffle, so a busy key costs no more than a quiet one) or with the
bucketed sequence operators, never with a window over a whole key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdlake.operators.sequence import SURROGATE_BUCKET, carry_forward, neighbour


def current(history: DataFrame) -> DataFrame:
    """The current versions, all columns."""
    return history.where(F.col("is_current"))


def existing_at(history: DataFrame, at: dt.datetime) -> DataFrame:
    """Versions valid at ``at`` that are not deletes."""
    t = F.lit(at).cast("timestamp_ntz")
    return history.where(
        (F.col("is_deleted") == F.lit(False)) & (F.col("valid_from") <= t) & (t < F.col("valid_to"))
    )


def multiple_current(history: DataFrame, key: str = "_id") -> DataFrame:
    """Keys with more than one current version."""
    per_key = history.groupBy(key).agg(F.count(F.when(F.col("is_current"), 1)).alias("current_versions"))
    return per_key.where(F.col("current_versions") > 1)


def inverted_intervals(history: DataFrame) -> DataFrame:
    """Versions whose interval is empty or inverted, with the gap in whole
    seconds (rounded down)."""
    rows = history.where(F.col("valid_from").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
    micros = F.unix_micros(F.col("valid_from").cast("timestamp")) - F.unix_micros(F.col("valid_to").cast("timestamp"))
    gap = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
    return rows.select("surrogate_key", "_id", "valid_from", "valid_to", gap.alias("gap_seconds"))


def first_version_deletes(history: DataFrame, key: str = "_id") -> DataFrame:
    """Keys whose first captured version is a delete."""
    first = history.groupBy(key).agg(
        F.min_by(F.struct("surrogate_key", "valid_from", "is_deleted"), F.col("surrogate_key")).alias("f")
    )
    return first.where(F.col("f.is_deleted")).select(
        key, F.col("f.surrogate_key").alias("surrogate_key"), F.col("f.valid_from").alias("valid_from")
    )


def returns(history: DataFrame, key: str = "_id") -> DataFrame:
    """Keys inserted again right after a delete: number of returns and the
    time of the last one."""
    seq = neighbour(
        history.select(key, "surrogate_key", "change_type", "is_deleted", "valid_from"),
        key=[key],
        bucket=F.floor(F.col("surrogate_key") / F.lit(SURROGATE_BUCKET)),
        order=["surrogate_key"],
        values=["is_deleted"],
        direction="prev",
    )
    back = seq.where((F.col("change_type") == F.lit("INSERT")) & F.col("prev_is_deleted").eqNullSafe(True))
    return back.groupBy(key).agg(
        F.count(F.lit(1)).alias("returns"),
        F.max_by("valid_from", "surrogate_key").alias("last_return"),
    )


def versions_histogram(history: DataFrame, key: str = "_id") -> DataFrame:
    """How many keys have 1, 2, 3 ... versions."""
    per_key = history.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("users"))


def change_types_per_hour(history: DataFrame, key: str = "_id") -> DataFrame:
    """Events and distinct keys per hour of ``valid_from`` and change type."""
    return history.groupBy(
        F.date_trunc("hour", F.col("valid_from")).cast("timestamp_ntz").alias("hour"), "change_type"
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct(key).alias("users"))


def live_over_time(history: DataFrame, start: dt.datetime, end: dt.datetime,
                   step: dt.timedelta = dt.timedelta(hours=1), key: str = "_id") -> DataFrame:
    """At every instant ``start, start + step, ... <= end``: versions that
    existed (not deleted, ``valid_from <= at < valid_to``) and distinct keys.

    Each version is expanded only to the grid instants inside its interval,
    so the work is bounded by rows times grid size; instants without rows
    give zeros.
    """
    spark = history.sparkSession
    step_s = int(step.total_seconds())
    t0 = F.lit(start).cast("timestamp_ntz")
    n = int((end - start).total_seconds() // step_s)
    rows = history.where(
        (F.col("is_deleted") == F.lit(False)) & F.col("valid_from").isNotNull() & (F.col("valid_from") < F.col("valid_to"))
    )
    def sec(c: str):
        return F.unix_micros(F.col(c).cast("timestamp")) - F.unix_micros(t0.cast("timestamp"))

    first = F.greatest(F.lit(0), F.ceil(sec("valid_from") / F.lit(step_s * 1_000_000)))
    last = F.least(F.lit(n), F.ceil(sec("valid_to") / F.lit(step_s * 1_000_000)) - 1)
    expanded = rows.where(first <= last).select(
        key, F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))).alias("i")
    )
    counts = expanded.groupBy("i").agg(
        F.count(F.lit(1)).alias("live_versions"), F.count_distinct(key).alias("live_users")
    )
    grid = spark.range(0, n + 1).withColumnRenamed("id", "i")
    return grid.join(counts, "i", "left").select(
        (t0 + F.make_dt_interval(secs=F.col("i") * step_s)).cast("timestamp_ntz").alias("at"),
        F.coalesce("live_versions", F.lit(0)).cast("bigint").alias("live_versions"),
        F.coalesce("live_users", F.lit(0)).cast("bigint").alias("live_users"),
    )


def compact(reduced: DataFrame, tracked: list[str], key: str = "_id") -> DataFrame:
    """Merge consecutive versions of a key with equal tracked values
    (null-safe) into one interval: a run starts where the previous version's
    values differ or where there is none."""
    cols = [key, "surrogate_key", "valid_from", "valid_to", "is_current", *tracked]
    bucket = F.floor(F.col("surrogate_key") / F.lit(SURROGATE_BUCKET))
    seq = neighbour(reduced.select(*dict.fromkeys(cols)), key=[key], bucket=bucket,
                    order=["surrogate_key"], values=tracked, direction="prev")
    same = F.lit(True)
    for t in tracked:
        same = same & F.col(t).eqNullSafe(F.col("prev_" + t))
    seq = seq.withColumn("_start", F.when(~(F.col("prev_exists") & same), F.col("surrogate_key")))
    runs = carry_forward(seq, key=[key], bucket=bucket, order=["surrogate_key"], value="_start", name="first_key")
    ordered = F.col("surrogate_key")
    return runs.groupBy(key, "first_key").agg(
        *[F.first(t).alias(t) for t in tracked],
        F.min_by("valid_from", ordered).alias("valid_from"),
        F.max_by("valid_to", ordered).alias("valid_to"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by("is_current", ordered).alias("is_current"),
    )


def corrections(before: DataFrame, after: DataFrame, key: str = "_id") -> DataFrame:
    """Versions present in two histories whose ``valid_to`` or ``is_current``
    differ.  A version is identified by key and both sort keys; when several
    rows share an identity, the last one in version order stands for it.
    The join is on a struct of the identity, so NULL parts match."""
    ident = [key, "sort_key_1", "sort_key_2"]

    def last(h: DataFrame, tag: str) -> DataFrame:
        agg = h.groupBy(*ident).agg(
            F.max_by(F.struct("valid_to", "is_current"), F.col("surrogate_key")).alias("v")
        )
        return agg.select(
            F.struct(*ident).alias("_vid"), *ident,
            F.col("v.valid_to").alias("valid_to_" + tag), F.col("v.is_current").alias("is_current_" + tag),
        )

    b = last(before, "before")
    a = last(after, "after").drop(*ident)
    both = b.join(a, "_vid")
    changed = ~F.col("valid_to_before").eqNullSafe(F.col("valid_to_after")) | ~F.col(
        "is_current_before"
    ).eqNullSafe(F.col("is_current_after"))
    return both.where(changed).select(
        *ident, "valid_to_before", "valid_to_after", "is_current_before", "is_current_after"
    )

"""Report operators over the history or the reduced table.

Each takes column names and parameters, so the same operator answers the
question for e-mail domain, country or age group.  Aggregations are plain
``groupBy`` (partial aggregation before the shuffle); sequences within a key
use the skew-safe ``neighbour`` operator; totals over grouped rows use an
empty window, which holds one row per group, never one per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scdlake.functions.events import minutes_crossed
from scdlake.operators.sequence import SURROGATE_BUCKET, neighbour


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 100) -> Column:
    """``round(scale * numerator / denominator, 2)`` for non-negative integers,
    halves away from zero, in exact integer arithmetic (no binary rounding of
    ties such as 1.005)."""
    num = numerator.cast("bigint") * F.lit(scale * 200) + denominator.cast("bigint")
    den = denominator.cast("bigint") * 2
    quotient = ((num - F.pmod(num, den)) / den).cast("bigint")
    return quotient.cast("double") / F.lit(100.0)


def active_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_current"))


def live_rows(df: DataFrame, column: str) -> DataFrame:
    """Versions that are not deletes (NULL flag excluded) and carry a value."""
    return df.where((F.col("is_deleted") == F.lit(False)) & F.col(column).isNotNull())


def active_count(df: DataFrame, key: str = "_id", name: str = "active_users") -> DataFrame:
    """Distinct non-NULL ``key`` among current rows."""
    return active_rows(df).agg(F.count_distinct(key).alias(name))


def distribution(rows: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (NULL is a group), the grand total and each
    group's share as a 0-1 fraction, ordered by value, NULL last."""
    groups = rows.groupBy(column).agg(F.count(F.lit(1)).alias("number_of_users"))
    total = F.sum("number_of_users").over(Window.partitionBy())
    return (
        groups.withColumn("total_users", total.cast("bigint"))
        .withColumn("percentage", F.col("number_of_users") / F.col("total_users"))
        .orderBy(F.col(column).asc_nulls_last())
    )


def active_distribution(df: DataFrame, column: str) -> DataFrame:
    """``distribution`` over the current rows."""
    return distribution(active_rows(df), column)


def as_of_rows(df: DataFrame, at: dt.datetime) -> DataFrame:
    """Versions that existed at instant ``at``: not deleted and
    ``valid_from <= at < valid_to``."""
    t = F.lit(at).cast("timestamp_ntz")
    return df.where(
        (F.col("is_deleted") == F.lit(False)) & (F.col("valid_from") <= t) & (t < F.col("valid_to"))
    )


def value_share(df: DataFrame, column: str, value: str, name: str = "active_users_percentage") -> DataFrame:
    """Percent of current rows whose ``column`` equals ``value`` exactly, two
    decimals; no row when none match.  The total counts NULL values too."""
    act = active_rows(df)
    agg = act.agg(
        F.count(F.when(F.col(column) == F.lit(value), 1)).alias("n"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.where(F.col("n") > 0).select(
        F.lit(value).alias(column), rounded_ratio(F.col("n"), F.col("total")).alias(name)
    )


def top_groups(df: DataFrame, filter_column: str, value: str, group: str, k: int = 3) -> DataFrame:
    """The ``k`` values of ``group`` with most current rows whose
    ``filter_column`` equals ``value``; ties by value ascending, NULL last."""
    rows = active_rows(df).where(F.col(filter_column) == F.lit(value))
    counts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("number_of_users"))
    return counts.orderBy(F.col("number_of_users").desc(), F.col(group).asc_nulls_last()).limit(k)


def changed_count(df: DataFrame, column: str, key: str = "_id", name: str = "total_number_of_users") -> DataFrame:
    """Keys with more than one distinct ``column`` value over live versions,
    including keys deleted later.  One row; 0 when none."""
    per_key = live_rows(df, column).groupBy(key).agg(F.count_distinct(column).alias("values"))
    return per_key.agg(F.count(F.when(F.col("values") > 1, 1)).cast("bigint").alias(name))


def transitions(df: DataFrame, column: str, key: str = "_id", order: str = "surrogate_key") -> DataFrame:
    """Each live version paired with the next live version of its key (in
    ``order``), kept when the values differ: ``key, from_<c>, to_<c>``.

    Deletes and versions without a value are dropped first, so a pair may
    span them."""
    live = live_rows(df, column).select(key, order, column)
    seq = neighbour(
        live,
        key=[key],
        bucket=F.floor(F.col(order) / F.lit(SURROGATE_BUCKET)),
        order=[order],
        values=[column],
        direction="next",
    )
    return seq.where(F.col("next_" + column).isNotNull() & (F.col(column) != F.col("next_" + column))).select(
        key, F.col(column).alias("from_value"), F.col("next_" + column).alias("to_value")
    )


def transition_counts(df: DataFrame, column: str, names: tuple[str, str], key: str = "_id") -> DataFrame:
    """Every (from, to) change with its number of pairs and distinct keys."""
    pairs = transitions(df, column, key)
    return pairs.groupBy(
        F.col("from_value").alias(names[0]), F.col("to_value").alias(names[1])
    ).agg(F.count(F.lit(1)).alias("transition_count"), F.count_distinct(key).alias("users"))


def top_transitions(df: DataFrame, column: str, names: tuple[str, str], k: int = 5, key: str = "_id") -> DataFrame:
    """The ``k`` commonest changes; ties by from, then to, ascending."""
    counts = transition_counts(df, column, names, key).drop("users")
    return counts.orderBy(
        F.col("transition_count").desc(), F.col(names[0]).asc(), F.col(names[1]).asc()
    ).limit(k)


def activity_spans(df: DataFrame, key: str = "_id", time: str = "valid_from", keep_null_key: bool = False) -> DataFrame:
    """Per key: versions, first and last event time and the minute boundaries
    crossed between them (NULL when all times are NULL)."""
    rows = df if keep_null_key else df.where(F.col(key).isNotNull())
    per_key = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("events"),
        F.min(time).alias("first_event"),
        F.max(time).alias("last_event"),
    )
    return per_key.withColumn("span_minutes", minutes_crossed("first_event", "last_event"))


def average_span(df: DataFrame, key: str = "_id", name: str = "average_time_span_in_minutes") -> DataFrame:
    """Mean span in minutes of keys with more than one event, two decimals,
    halves away from zero; NULL when no key qualifies.  Every key value is a
    group, NULL included, as in a SQL ``GROUP BY``."""
    spans = activity_spans(df, key, keep_null_key=True).where(F.col("events") > 1)
    agg = spans.agg(F.sum("span_minutes").alias("s"), F.count("span_minutes").alias("c"))
    return agg.select(F.when(F.col("c") > 0, rounded_ratio(F.col("s"), F.col("c"), scale=1)).alias(name))

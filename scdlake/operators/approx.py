"""Approximate answers for dashboards: sketches instead of exact shuffles.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna summary) merge partial sketches per partition, so the
shuffle carries sketches, not rows or distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of distinct-count estimates; 1 % keeps 95 % of
# answers within 2 %.
DISTINCT_RSD = 0.01
# Accuracy of percentile summaries: rank error about n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(name))


def approx_distinct_by(df: DataFrame, group: F.Column, group_name: str, column: str, name: str,
                       rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(group.alias(group_name)).agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(name))


def quantiles(df: DataFrame, column: str, qs: list[float], value_name: str, value_type: str = "double",
              accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """One row per quantile ``q``: ``quantile, <value_name>``."""
    agg = df.agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return agg.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").cast(value_type).alias(value_name)
    )


def heavy_hitters(df: DataFrame, column: str, share: float, name: str) -> DataFrame:
    """Values (NULL excluded) holding at least ``share`` of all rows, with
    their counts.  Counts per value are merged map-side before the shuffle,
    and the total is summed over the grouped rows (one per value)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    total = F.sum(name).over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col(column).isNotNull() & (F.col(name) >= F.lit(share) * F.col("_total")))
        .drop("_total")
    )


def sampled_share(df: DataFrame, column: str, value: str, fraction: float, name: str,
                  seed: int | None = None) -> DataFrame:
    """Percent of rows with ``column == value`` estimated from a Bernoulli
    row sample of ``fraction``."""
    s = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = s.agg(F.count(F.when(F.col(column) == F.lit(value), 1)).alias("k"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.lit(value).alias(column),
        F.when(F.col("n") > 0, F.lit(100.0) * F.col("k") / F.col("n")).alias(name),
    )

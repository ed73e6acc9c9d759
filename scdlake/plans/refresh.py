"""Jobs that refresh the stored tables: the whole batch flow, safe replacement, lasting keys and erasure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdlake.plans.inputs import DEFAULT_AS_OF, existing_log, landing_lines
from scdlake.plans.lake import Lake
from scdlake.session import scratch_path


def full_refresh(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                 lake_path: str | None = None, load_id: str = "all") -> DataFrame:
    """Load all landed lines into the log, rebuild history and reduced table,
    and return the reduced table as written."""
    lake = Lake(spark, lake_path or scratch_path(spark, "lake"), base_log=[existing_log(spark, root)])
    lake.load(landing_lines(spark, root), load_id)
    lake.rebuild(as_of)
    return lake.reduced()




class RefreshStopped(Exception):
    """Raised by a check that finds a new history unfit to be shown."""


def safe_table_refresh(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What readers see after each of three refreshes, the second of which stops between its two tables.

    Refresh 1 has the existing log alone, 2 and 3 the landed lines too.
    """
    lake = Lake(spark, scratch_path(spark, "safe"), base_log=[existing_log(spark, root)])

    def stop(history: DataFrame) -> None:
        raise RefreshStopped

    def seen(refresh: int) -> DataFrame:
        figures = [F.count("*").alias("rows"), F.count_distinct(F.when(F.col("is_current"), F.col("_id"))).alias("current_users"),
                   F.max("valid_from").alias("last_event")]
        tables = {"users": lake.history(), "users_without_pii": lake.reduced()}
        history, reduced = (t.agg(*figures).select(F.lit(refresh).alias("refresh"), F.lit(name).alias("table_name"), "*") for name, t in tables.items())
        return history.union(reduced)

    lake.rebuild(as_of)
    out = seen(1)
    lake.load(landing_lines(spark, root), "all")
    try:
        lake.rebuild(as_of, check=stop)
    except RefreshStopped:
        out = out.union(seen(2))
    lake.rebuild(as_of)
    return out.union(seen(3))


def stable_version_keys(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The history after the landed lines were loaded, where versions published before keep their surrogate keys."""
    lake = Lake(spark, scratch_path(spark, "keys"), base_log=[existing_log(spark, root)])
    lake.rebuild(as_of)
    lake.load(landing_lines(spark, root), "all")
    lake.refresh_after("all", as_of)
    return lake.history()


def erase_deleted_users(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The log after the personal data of users who deleted their account were erased from it and all tables built anew."""
    lake = Lake(spark, scratch_path(spark, "erasure"))
    lake.load_rows(existing_log(spark, root), "existing")
    lake.load(landing_lines(spark, root), "all")
    lake.rebuild(as_of)
    lake.erase_deleted(as_of)
    return lake.log()


# DuckDB SQL of the erased log, over the CTEs of ``scdlake.plans.inputs``, used by the tests.
ERASE_DELETED_USERS_SQL = """
SELECT uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys, source_metadata,
       CASE WHEN e._id IS NULL THEN payload ELSE json_object('_id', e._id)::VARCHAR END AS payload,
       CASE WHEN e._id IS NULL THEN update_description END AS update_description, CASE WHEN e._id IS NULL THEN raw_json END AS raw_json
FROM full_log LEFT JOIN (
    SELECT DISTINCT _id FROM (SELECT *, rank() OVER (PARTITION BY _id ORDER BY sort_key_1 DESC NULLS FIRST, sort_key_2 DESC NULLS FIRST,
                                                     uuid DESC NULLS FIRST) AS r FROM user_changes WHERE _id IS NOT NULL) AS v
    WHERE r = 1 AND is_deleted) AS e ON object = 'users' AND json_extract_string(payload, '$._id') = e._id
"""

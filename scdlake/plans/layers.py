"""Jobs that build the layers: log, quarantine, history, reduced table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdlake.functions.events import folder_minute
from scdlake.operators.envelope import KIND_BLANK, KIND_EVENT, classify_lines, quarantine
from scdlake.operators.flatten import CHANGE_COLUMNS, flatten_changes
from scdlake.plans.inputs import DEFAULT_AS_OF, existing_log, lake_with_history, landing_lines, loaded_lake
from scdlake.plans.lake import Lake
from scdlake.schemas import LOG_COLUMNS
from scdlake.session import scratch_path
from scdlake.sources import landing, tables


def bronze_ingest_all(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed event line into a log (existing rows kept, duplicates
    kept) and its bad lines into the quarantine; returns the appended rows."""
    lake = Lake(spark, scratch_path(spark, "ingest"), base_log=[existing_log(spark, root)])
    lake.load(landing_lines(spark, root), "all")
    return lake.appended()


def load_export(spark: SparkSession, path: str) -> DataFrame:
    """Load a collection's whole export, one file of any size, into a new log.

    Returns the event rows with ``file_line``, their position in the file; bad
    lines are in the lake's quarantine with theirs.
    """
    lake = Lake(spark, scratch_path(spark, "export"))
    lake.load(landing.read_lines(spark, path), "export")
    return lake.landed().select(F.col("line_no").alias("file_line"), *LOG_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line that is neither blank nor an event, with location and
    reason (``malformed`` or ``not_object``).  Writes the quarantine table and
    the blank, quarantined and event lines per file; returns the quarantine
    as written."""
    work = scratch_path(spark, "quarantine")
    lines = landing_lines(spark, root)
    tables.replace(quarantine(lines), f"{work}/quarantine", "quarantine")
    tables.replace(line_counts_per_file(lines), f"{work}/file_line_counts", "file_line_counts")
    return spark.read.parquet(f"{work}/quarantine")


def file_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, event lines, blank lines and quarantined lines of every landed
    file, so that a writer that crashed mid-file shows up at file level."""
    return line_counts_per_file(landing_lines(spark, root))


def line_counts_per_file(lines: DataFrame) -> DataFrame:
    """Blank, quarantined and event lines per file."""
    k = F.col("kind")
    return classify_lines(lines).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(k == KIND_EVENT, 1)).alias("events"),
        F.count(F.when(k == KIND_BLANK, 1)).alias("blank"),
        F.count(F.when((k != KIND_EVENT) & (k != KIND_BLANK), 1)).alias("quarantined"),
    )


def events_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Landing volume per minute folder: files, lines, events, blank and
    malformed lines."""
    lines = classify_lines(landing_lines(spark, root))
    k = F.col("kind")
    return lines.groupBy(folder_minute("path").alias("minute")).agg(
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(k == KIND_EVENT, 1)).alias("events"),
        F.count(F.when(k == KIND_BLANK, 1)).alias("blank"),
        F.count(F.when((k != KIND_EVENT) & (k != KIND_BLANK), 1)).alias("malformed"),
    )


def partition_scan(spark: SparkSession, root: str,
                   logical_date: dt.datetime = dt.datetime(2026, 2, 5, 16, 38, 27, 500000)) -> DataFrame:
    """Lines of the minute folder of one logical time (seconds ignored),
    blank and malformed lines included; nothing when the folder is absent."""
    lines = landing.in_minute_folder(landing_lines(spark, root), logical_date)
    return lines.select("path", "line_no", "line")


def catch_up_range(spark: SparkSession, root: str,
                   start: dt.datetime = dt.datetime(2026, 2, 5, 22, 5),
                   end: dt.datetime = dt.datetime(2026, 2, 5, 22, 50)) -> DataFrame:
    """Backfill the minute folders in ``[start, end)`` in one scan, whatever
    their landing time; minutes without a folder are no error.  Returns the
    rows appended to the log."""
    lake = Lake(spark, scratch_path(spark, "catch-up"), base_log=[existing_log(spark, root)])
    lake.load(landing.in_minute_range(landing_lines(spark, root), start, end), "catch-up")
    return lake.appended()


def payload_flatten(spark: SparkSession, root: str) -> DataFrame:
    """User change events of the existing log as typed columns."""
    return flatten_changes(existing_log(spark, root)).select(*CHANGE_COLUMNS)


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the type-2 history of users over the full log and replace the
    stored one; the rows written and the invalid birthdays are noted with it."""
    lake = loaded_lake(spark, root)
    lake.show(users=lake.write_history())
    return lake.history()


def pii_free_users(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Replace the stored reduced table by the history without direct identifiers."""
    lake = lake_with_history(spark, root)
    lake.show(users_without_pii=lake.write_reduced(None, as_of))
    return lake.reduced()


# ---------------------------------------------------------------------------
# DuckDB SQL of the same jobs over views named after the tables (see
# ``scdlake.plans.inputs``), used by the tests.
# ---------------------------------------------------------------------------

LOG_COLUMNS_SQL = (
    "uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys, "
    "source_metadata, payload, update_description, raw_json"
)

BRONZE_INGEST_ALL_SQL = f"SELECT {LOG_COLUMNS_SQL} FROM landed_log"

FOLDER_MINUTE_SQL = (
    "strptime(regexp_extract(path, '(\\d{4}/\\d{2}/\\d{2}/\\d{2}/\\d{2})/[^/]+$', 1), '%Y/%m/%d/%H/%M')"
)

CATCH_UP_RANGE_SQL = f"""
SELECT {LOG_COLUMNS_SQL} FROM landed_log
WHERE {FOLDER_MINUTE_SQL} >= TIMESTAMP '2026-02-05 22:05:00'
  AND {FOLDER_MINUTE_SQL} < TIMESTAMP '2026-02-05 22:50:00'
"""

PARTITION_SCAN_SQL = """
SELECT path, line_no, line FROM change_lines
WHERE starts_with(path, 'users/2026/02/05/16/38/')
  AND regexp_full_match(substr(path, 24), 'events-[^/]*\\.jsonl')
"""

QUARANTINE_BAD_LINES_SQL = """
SELECT path, line_no, kind AS reason, line FROM landed_kinds WHERE kind IN ('malformed', 'not_object')
"""

EVENTS_PER_MINUTE_SQL = f"""
SELECT {FOLDER_MINUTE_SQL} AS minute, count(DISTINCT path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'event') AS events,
       count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind IN ('malformed', 'not_object')) AS malformed
FROM landed_kinds GROUP BY 1
"""

PAYLOAD_FLATTEN_SQL = """
SELECT uuid, _id, firstname, lastname, email, phone, birthday, gender, street, city, zipcode, country,
       latitude, longitude, website, image, change_type, is_deleted, sort_keys, sort_key_1, sort_key_2,
       source_ts
FROM user_changes
"""

FILE_LINE_COUNTS_SQL = """
SELECT path, count(*) AS lines, count(*) FILTER (WHERE kind = 'event') AS events,
       count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind IN ('malformed', 'not_object')) AS quarantined
FROM landed_kinds GROUP BY path
"""

SCD2_HISTORY_SQL = "SELECT * FROM history"
PII_FREE_USERS_SQL = "SELECT * FROM users_without_pii"

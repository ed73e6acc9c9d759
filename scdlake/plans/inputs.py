"""Shared inputs of the jobs: landing lines, the full log, history, reduced table.

*Full log* means the existing log (``cdc_log``) plus every event line of the
landing zone (``change_lines``) normalised into log rows - what a complete
load leaves in the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scdlake.plans.lake import Lake, stored_reduced
from scdlake.schemas import LOG_COLUMNS
from scdlake.session import checkpoint_root, use_utc
from scdlake.sources.tables import input_state, read_table, spread

# Reference date for age groups in published reports.
DEFAULT_AS_OF = dt.date(2026, 3, 1)
# The load that holds every line of a landing zone.
ALL_LINES = "all-lines"


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landing zone's lines: ``path, line_no, landed_at, line``."""
    use_utc(spark)
    return spread(read_table(spark, root, "change_lines").select("path", "line_no", "landed_at", "line"), by=["path", "line_no"])


def existing_log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, root, "cdc_log").select(*LOG_COLUMNS))


def ingest_runs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "ingest_runs")


def loaded_lake(spark: SparkSession, root: str) -> Lake:
    """A lake with the existing log and every landed line of the tables in
    ``root``.  It is kept below the checkpoint folder under the state of their
    files, so lines are parsed once and again only when a table has changed."""
    use_utc(spark)
    state = input_state(spark, root, ["change_lines", "cdc_log"])
    lake = Lake(spark, f"{checkpoint_root(spark).rstrip('/')}/scdlake-layers-{state}", base_log=[existing_log(spark, root)])
    if ALL_LINES not in lake.snapshots.version().tables.get("files", {}):
        lake.load(landing_lines(spark, root), ALL_LINES)
    return lake


def lake_with_history(spark: SparkSession, root: str) -> Lake:
    """The same with the history of the full log."""
    lake = loaded_lake(spark, root)
    if not lake.has("users"):
        lake.show(users=lake.write_history())
    return lake


def full_log(spark: SparkSession, root: str) -> DataFrame:
    """The existing log plus all landed event rows."""
    return loaded_lake(spark, root).log()


def full_history(spark: SparkSession, root: str) -> DataFrame:
    """The 24-column history over the full log, read from where it is stored."""
    return lake_with_history(spark, root).history()


def full_reduced(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The reduced table over the full log, read from where it is stored."""
    return stored_reduced(lake_with_history(spark, root), as_of)


# ---------------------------------------------------------------------------
# The same inputs in DuckDB SQL, over views named after the tables.  Jobs
# compose these common table expressions with their own final SELECT; the
# test suite runs them as an independent check of the Spark jobs.
# ---------------------------------------------------------------------------

LANDED_LOG_SQL = r"""
landed_lines AS (
    SELECT path, line_no, landed_at, line,
           trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t
    FROM change_lines
),
landed_kinds AS (
    SELECT *,
           CASE WHEN t = '' THEN 'blank'
                WHEN NOT json_valid(t) THEN 'malformed'
                WHEN left(t, 1) = '{' THEN 'event'
                ELSE 'not_object' END AS kind
    FROM landed_lines
),
landed_log AS (
    SELECT
        json_extract_string(t, '$.uuid') AS uuid,
        timezone('UTC', try_cast(json_extract_string(t, '$.read_timestamp') AS TIMESTAMPTZ)) AS read_ts,
        timezone('UTC', try_cast(json_extract_string(t, '$.source_timestamp') AS TIMESTAMPTZ)) AS source_ts,
        json_extract_string(t, '$.object') AS object,
        json_extract_string(t, '$.read_method') AS read_method,
        json_extract_string(t, '$.stream_name') AS stream_name,
        nullif(json_extract(t, '$.sort_keys')::VARCHAR, 'null') AS sort_keys,
        nullif(json_extract(t, '$.source_metadata')::VARCHAR, 'null') AS source_metadata,
        nullif(json_extract(t, '$.payload')::VARCHAR, 'null') AS payload,
        nullif(json_extract(t, '$.update_description')::VARCHAR, 'null') AS update_description,
        json(t)::VARCHAR AS raw_json,
        path, line_no, landed_at
    FROM landed_kinds
    WHERE kind = 'event'
)"""

FULL_LOG_SQL = LANDED_LOG_SQL + r""",
full_log AS (
    SELECT uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys,
           source_metadata, payload, update_description, raw_json
    FROM cdc_log
    UNION ALL
    SELECT uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys,
           source_metadata, payload, update_description, raw_json
    FROM landed_log
)"""


def changes_sql(log: str, prefix: str = "") -> str:
    """Typed user change rows of the log relation ``log`` (CTE
    ``<prefix>user_changes``)."""
    return rf"""
{prefix}user_changes AS (
    SELECT
        uuid,
        json_extract_string(payload, '$._id') AS _id,
        json_extract_string(payload, '$.firstname') AS firstname,
        json_extract_string(payload, '$.lastname') AS lastname,
        json_extract_string(payload, '$.email') AS email,
        json_extract_string(payload, '$.phone') AS phone,
        CASE WHEN regexp_full_match(json_extract_string(payload, '$.birthday'), '\d{{4}}-\d{{2}}-\d{{2}}')
             THEN try_cast(json_extract_string(payload, '$.birthday') AS DATE) END AS birthday,
        json_extract_string(payload, '$.gender') AS gender,
        json_extract_string(payload, '$.address.street') AS street,
        json_extract_string(payload, '$.address.city') AS city,
        json_extract_string(payload, '$.address.zipcode') AS zipcode,
        json_extract_string(payload, '$.address.country') AS country,
        try_cast(json_extract_string(payload, '$.address.latitude') AS DOUBLE) AS latitude,
        try_cast(json_extract_string(payload, '$.address.longitude') AS DOUBLE) AS longitude,
        json_extract_string(payload, '$.website') AS website,
        json_extract_string(payload, '$.image') AS image,
        json_extract_string(source_metadata, '$.change_type') AS change_type,
        try_cast(json_extract_string(source_metadata, '$.is_deleted') AS BOOLEAN) AS is_deleted,
        sort_keys,
        try_cast(json_extract_string(sort_keys, '$[0]') AS BIGINT) AS sort_key_1,
        try_cast(json_extract_string(sort_keys, '$[1]') AS BIGINT) AS sort_key_2,
        source_ts
    FROM {log}
    WHERE object = 'users'
)"""


def history_sql(log: str, prefix: str = "") -> str:
    """CTEs ``user_changes``, ``numbered``, ``versions`` and ``history`` over
    the log relation ``log``, each name with ``prefix``."""
    body = changes_sql(log, prefix) + """,
{p}numbered AS (
    SELECT *,
           ROW_NUMBER() OVER (ORDER BY _id NULLS LAST, sort_key_1 NULLS LAST, sort_key_2 NULLS LAST,
                              uuid NULLS LAST, source_ts NULLS LAST) AS surrogate_key
    FROM {p}user_changes
),
{p}versions AS (
    SELECT *, LEAD(source_ts) OVER (PARTITION BY _id ORDER BY surrogate_key) AS next_ts
    FROM {p}numbered
),
{p}history AS (
    SELECT
        surrogate_key,
        _id, firstname, lastname, email, phone, birthday, gender, street, city, zipcode, country,
        latitude, longitude, website, image, change_type, is_deleted, sort_keys, sort_key_1, sort_key_2,
        source_ts AS valid_from,
        COALESCE(next_ts, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
        COALESCE(next_ts IS NULL AND is_deleted = false, false) AS is_current
    FROM {p}versions
)"""
    return body.replace("{p}", prefix)


HISTORY_SQL = history_sql("full_log")

REDUCED_SQL = HISTORY_SQL + r""",
users_without_pii AS (
    SELECT
        surrogate_key,
        _id,
        split_part(email, '@', 2) AS email_domain,
        printf('[%d-%d]', age - age % 10, age - age % 10 + 10) AS age_group,
        country, valid_from, valid_to, is_current, is_deleted
    FROM (SELECT *, 2026 - year(birthday) AS age FROM history)
)"""


def sql_with(ctes: str, body: str) -> str:
    """``WITH <ctes> <body>``."""
    return "WITH " + ctes.strip() + "\n" + body.strip()


def log_ctes() -> str:
    """CTEs up to ``full_log``."""
    return FULL_LOG_SQL


def history_ctes() -> str:
    """CTEs up to ``history``."""
    return FULL_LOG_SQL + "," + HISTORY_SQL


def reduced_ctes() -> str:
    """CTEs up to ``users_without_pii``."""
    return FULL_LOG_SQL + "," + REDUCED_SQL

"""Jobs about the history itself and about data quality of the log."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdlake import schemas
from scdlake.functions.events import folder_minute, minutes_crossed, seconds_between
from scdlake.operators import approx, inspect, quality, reports
from scdlake.operators.flatten import flatten_changes
from scdlake.operators.history import history
from scdlake.plans.inputs import (
    DEFAULT_AS_OF,
    existing_log,
    full_history,
    full_log,
    full_reduced,
    landing_lines,
    loaded_lake,
)
from scdlake.plans.reporting import DEFAULT_DOMAIN
from scdlake.session import scratch_path
from scdlake.sources import tables

log_msg = logging.getLogger(__name__)

# Instant of the past snapshots.
DEFAULT_AT = dt.datetime(2026, 2, 5, 22, 0, 0)


def current_users(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every user, all 24 history columns."""
    return inspect.current(full_history(spark, root))


def users_as_of(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Each user's version valid at instant ``at``."""
    return inspect.existing_at(full_history(spark, root), at).select(
        "_id", "surrogate_key", "email", "country", "birthday", "valid_from", "valid_to"
    )


def multiple_current_keys(spark: SparkSession, root: str) -> DataFrame:
    """Users with more than one current version."""
    return inspect.multiple_current(full_history(spark, root))


def inverted_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Versions whose validity interval is empty or inverted."""
    return inspect.inverted_intervals(full_history(spark, root))


def delete_without_insert(spark: SparkSession, root: str) -> DataFrame:
    """Users whose first captured version is a delete."""
    return inspect.first_version_deletes(full_history(spark, root))


def reinserted_users(spark: SparkSession, root: str) -> DataFrame:
    """Users inserted again after a delete, with the number of returns."""
    return inspect.returns(full_history(spark, root))


def versions_per_user_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many users have 1, 2, 3 ... versions."""
    return inspect.versions_histogram(full_history(spark, root))


def change_type_counts_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates and deletes per hour of source time."""
    return inspect.change_types_per_hour(full_history(spark, root))


def active_users_over_time(spark: SparkSession, root: str,
                           start: dt.datetime = dt.datetime(2026, 2, 4, 17, 0, 0),
                           end: dt.datetime = dt.datetime(2026, 2, 6, 4, 0, 0)) -> DataFrame:
    """Hourly number of existing versions and users."""
    return inspect.live_over_time(full_history(spark, root), start, end)


def history_compaction(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The reduced history merged into change-only intervals."""
    tracked = ["email_domain", "age_group", "country", "is_deleted"]
    out = inspect.compact(full_reduced(spark, root, as_of), tracked)
    return out.select("_id", "first_key", "email_domain", "age_group", "country", "is_deleted",
                      "valid_from", "valid_to", "versions", "is_current")


def late_event_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Versions whose interval end or current flag change once late lines
    (folder minute after the source minute) are included."""
    landed = loaded_lake(spark, root).landed()
    late = F.coalesce(minutes_crossed(F.col("source_ts"), folder_minute("path")) > 0, F.lit(False))
    before_log = existing_log(spark, root).unionByName(landed.where(~late).select(*schemas.LOG_COLUMNS))
    return inspect.corrections(history(flatten_changes(before_log)), full_history(spark, root))


# --------------------------------------------------------------------------
# Data quality of the log and the landing zone
# --------------------------------------------------------------------------


def event_validation_report(spark: SparkSession, root: str, fail_on: tuple[str, ...] = ()) -> DataFrame:
    """User events of the full log breaking each data rule (all rules
    listed).  The offending rows are written for inspection; rules named in
    ``fail_on`` stop the job when broken, the others only report."""
    v = quality.validate(full_log(spark, root), fail_on=fail_on)
    tables.replace(v.offenders, scratch_path(spark, "rule-offenders"), "rule_offenders")
    return v.counts


def bronze_uuid_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Event ids on more than one log row."""
    return quality.uuid_duplicates(full_log(spark, root))


def dedup_redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    """The full log without redelivered copies (earliest read kept); writes
    the deduplicated log and returns it."""
    out = scratch_path(spark, "dedup")
    log = full_log(spark, root)
    before = log.count()
    written = tables.replace(quality.drop_redeliveries(log), out, "dedup")["rows_written"]
    log_msg.info("dropped %d redelivered rows of %d", before - written, before)
    return spark.read.parquet(out)


def schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payload members and JSON types seen in user events."""
    return quality.member_types(full_log(spark, root))


def field_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Document fields named as changed by update descriptions."""
    return quality.field_changes(full_log(spark, root))


def collection_split(spark: SparkSession, root: str) -> DataFrame:
    """Events per collection; writes one log per collection and returns the
    counts."""
    out = scratch_path(spark, "collections")
    log = full_log(spark, root)
    log.withColumn("collection", F.coalesce(F.col("object"), F.lit("__null__"))).write.partitionBy(
        "collection"
    ).mode("overwrite").parquet(out)
    return quality.collection_counts(log)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Event lines landed in a folder later than their source minute."""
    return quality.late_lines(landing_lines(spark, root))


def domain_case_variants(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """E-mail domains that differ only by case or surrounding spaces."""
    return quality.case_variants(full_reduced(spark, root, as_of))


def small_group_risk(spark: SparkSession, root: str, k: int = 5, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quasi-identifier combinations shared by fewer than ``k`` current users."""
    return quality.small_groups(full_reduced(spark, root, as_of), ["email_domain", "age_group", "country"], k)


# --------------------------------------------------------------------------
# Approximate answers
# --------------------------------------------------------------------------


def approx_active_users(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct active users."""
    return approx.approx_distinct(reports.active_rows(full_reduced(spark, root, as_of)), "_id",
                                  "approx_active_users")


def approx_daily_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users with a version starting each day."""
    h = full_history(spark, root).where(F.col("valid_from").isNotNull())
    return approx.approx_distinct_by(h, F.to_date("valid_from"), "day", "_id", "approx_users")


def approx_top_domains(spark: SparkSession, root: str, share: float = 0.01,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """E-mail domains holding at least ``share`` of the active rows."""
    return approx.heavy_hitters(reports.active_rows(full_reduced(spark, root, as_of)), "email_domain",
                                share, "approx_rows")


def approx_span_quantiles(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median, p90 and p99 of activity spans in minutes."""
    spans = reports.activity_spans(full_reduced(spark, root, as_of))
    spans = spans.where((F.col("events") > 1) & F.col("span_minutes").isNotNull())
    return approx.quantiles(spans, "span_minutes", [0.5, 0.9, 0.99], "span_minutes", "bigint")


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of capture lag (read minus source time)."""
    log = full_log(spark, root).where(
        (F.col("object") == "users") & F.col("read_ts").isNotNull() & F.col("source_ts").isNotNull()
    )
    lags = log.select(seconds_between("source_ts", "read_ts").alias("lag_s"))
    return approx.quantiles(lags, "lag_s", [0.5, 0.95, 0.99], "lag_s")


def ingestion_lag_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Capture lag per hour of source time: events, mean, max and min lag."""
    log = full_log(spark, root).where(
        (F.col("object") == "users") & F.col("read_ts").isNotNull() & F.col("source_ts").isNotNull()
    )
    lag = seconds_between("source_ts", "read_ts")
    return log.groupBy(F.date_trunc("hour", "source_ts").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.avg(lag).alias("avg_lag_s"),
        F.max(lag).alias("max_lag_s"), F.min(lag).alias("min_lag_s"),
    )


def sampled_domain_share(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN, fraction: float = 0.1,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of one e-mail domain among active rows, from a row sample."""
    return approx.sampled_share(reports.active_rows(full_reduced(spark, root, as_of)), "email_domain",
                                domain, fraction, "approx_percentage")




# ---------------------------------------------------------------------------
# DuckDB SQL of the exact jobs, over the CTEs of ``scdlake.plans.inputs``,
# used by the tests.  Approximate jobs are tested against exact counts.
# ---------------------------------------------------------------------------

CURRENT_USERS_SQL = "SELECT * FROM history WHERE is_current"

USERS_AS_OF_SQL = """
SELECT _id, surrogate_key, email, country, birthday, valid_from, valid_to FROM history
WHERE is_deleted = false AND valid_from <= TIMESTAMP '2026-02-05 22:00:00'
  AND TIMESTAMP '2026-02-05 22:00:00' < valid_to
"""

MULTIPLE_CURRENT_KEYS_SQL = """
SELECT _id, count(*) AS current_versions FROM history WHERE is_current GROUP BY _id HAVING count(*) > 1
"""

INVERTED_INTERVALS_SQL = """
SELECT surrogate_key, _id, valid_from, valid_to,
       floor(epoch_us(valid_from - valid_to) / 1000000)::BIGINT AS gap_seconds
FROM history WHERE valid_from IS NOT NULL AND valid_to <= valid_from
"""

DELETE_WITHOUT_INSERT_SQL = """
SELECT _id, surrogate_key, valid_from FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY surrogate_key) AS r FROM history
) AS h WHERE r = 1 AND is_deleted
"""

REINSERTED_USERS_SQL = """
SELECT _id, count(*) AS returns, arg_max_null(valid_from, surrogate_key) AS last_return FROM (
    SELECT *, lag(is_deleted) OVER (PARTITION BY _id ORDER BY surrogate_key) AS prev_deleted FROM history
) AS h WHERE change_type = 'INSERT' AND prev_deleted GROUP BY _id
"""

VERSIONS_PER_USER_HISTOGRAM_SQL = """
SELECT versions, count(*) AS users FROM (
    SELECT _id, count(*) AS versions FROM history WHERE _id IS NOT NULL GROUP BY _id
) AS v GROUP BY versions
"""

CHANGE_TYPE_COUNTS_PER_HOUR_SQL = """
SELECT date_trunc('hour', valid_from) AS hour, change_type, count(*) AS events, count(DISTINCT _id) AS users
FROM history GROUP BY ALL
"""

ACTIVE_USERS_OVER_TIME_SQL = """
SELECT g.at, count(h._id IS NOT NULL OR h.surrogate_key IS NOT NULL OR NULL) AS live_versions,
       count(DISTINCT h._id) AS live_users
FROM (SELECT unnest(generate_series(TIMESTAMP '2026-02-04 17:00:00', TIMESTAMP '2026-02-06 04:00:00',
                                    INTERVAL 1 HOUR)) AS at) AS g
LEFT JOIN history AS h ON h.is_deleted = false AND h.valid_from <= g.at AND g.at < h.valid_to
GROUP BY g.at
"""

HISTORY_COMPACTION_SQL = """
SELECT _id, min(surrogate_key) AS first_key, any_value(email_domain) AS email_domain,
       any_value(age_group) AS age_group, any_value(country) AS country, any_value(is_deleted) AS is_deleted,
       arg_min_null(valid_from, surrogate_key) AS valid_from, arg_max_null(valid_to, surrogate_key) AS valid_to,
       count(*) AS versions, arg_max_null(is_current, surrogate_key) AS is_current
FROM (
    SELECT *, sum(starts) OVER (PARTITION BY _id ORDER BY surrogate_key) AS run FROM (
        SELECT *, CASE WHEN lag(surrogate_key) OVER w IS NULL
                         OR lag(email_domain) OVER w IS DISTINCT FROM email_domain
                         OR lag(age_group) OVER w IS DISTINCT FROM age_group
                         OR lag(country) OVER w IS DISTINCT FROM country
                         OR lag(is_deleted) OVER w IS DISTINCT FROM is_deleted THEN 1 ELSE 0 END AS starts
        FROM users_without_pii WINDOW w AS (PARTITION BY _id ORDER BY surrogate_key)
    ) AS s
) AS r
GROUP BY _id, run
"""

EVENT_VALIDATION_REPORT_SQL = """
SELECT rule, events FROM (
    SELECT
        count(*) FILTER (WHERE source_ts IS NULL) AS no_source_ts,
        count(*) FILTER (WHERE json_extract_string(payload, '$._id') IS NULL) AS no_id,
        count(*) FILTER (WHERE try_cast(json_extract_string(source_metadata, '$.is_deleted') AS BOOLEAN) IS NULL)
            AS null_is_deleted,
        count(*) FILTER (WHERE (d AND ct IS DISTINCT FROM 'DELETE') OR (NOT d AND ct IS NOT DISTINCT FROM 'DELETE'))
            AS delete_mismatch,
        count(*) FILTER (WHERE b IS NOT NULL AND NOT coalesce(regexp_full_match(b, '\\d{4}-\\d{2}-\\d{2}')
                                                     AND try_cast(b AS DATE) IS NOT NULL, false)) AS bad_birthday,
        count(*) FILTER (WHERE e IS NOT NULL AND NOT regexp_full_match(e, '[^@\\s]+@[^@\\s]+')) AS bad_email,
        count(*) FILTER (WHERE NOT coalesce(regexp_full_match(sort_keys, '\\[-?\\d+,-?\\d+\\]'), false))
            AS bad_sort_keys,
        count(*) FILTER (WHERE try_cast(json_extract_string(source_metadata, '$.cluster_time.t') AS BIGINT)
                               IS DISTINCT FROM try_cast(json_extract_string(sort_keys, '$[0]') AS BIGINT)
                            OR try_cast(json_extract_string(source_metadata, '$.cluster_time.i') AS BIGINT)
                               IS DISTINCT FROM try_cast(json_extract_string(sort_keys, '$[1]') AS BIGINT))
            AS cluster_mismatch
    FROM (
        SELECT *, try_cast(json_extract_string(source_metadata, '$.is_deleted') AS BOOLEAN) AS d,
               json_extract_string(source_metadata, '$.change_type') AS ct,
               json_extract_string(payload, '$.birthday') AS b,
               json_extract_string(payload, '$.email') AS e
        FROM full_log WHERE object = 'users'
    ) AS u
) UNPIVOT (events FOR rule IN (no_source_ts, no_id, null_is_deleted, delete_mismatch, bad_birthday,
                                bad_email, bad_sort_keys, cluster_mismatch))
"""

BRONZE_UUID_DUPLICATES_SQL = """
SELECT uuid, count(*) AS copies, count(DISTINCT read_ts) AS distinct_reads,
       count(DISTINCT (uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys, source_metadata,
                       payload, update_description, raw_json)) = 1 AS identical
FROM full_log WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) > 1
"""

DEDUP_REDELIVERED_EVENTS_SQL = """
SELECT uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys, source_metadata, payload,
       update_description, raw_json
FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY read_ts NULLS LAST) AS r
      FROM full_log WHERE uuid IS NOT NULL) AS d
WHERE r = 1
UNION ALL
SELECT * FROM full_log WHERE uuid IS NULL
"""

SCHEMA_PROFILE_SQL = """
SELECT member,
       CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS rows, min(source_ts) AS first_seen
FROM (
    SELECT source_ts, member, json_type(payload, '$."' || member || '"') AS t FROM (
        SELECT source_ts, unnest(json_keys(payload)) AS member, payload FROM full_log
        WHERE object = 'users' AND json_type(payload) = 'OBJECT'
    ) AS m
    UNION ALL
    SELECT source_ts, 'address.' || k, json_type(payload, '$.address."' || k || '"') FROM (
        SELECT source_ts, payload, unnest(json_keys(payload, '$.address')) AS k FROM full_log
        WHERE object = 'users' AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.address') = 'OBJECT'
    ) AS a
) AS typed
GROUP BY ALL
"""

FIELD_CHANGE_FREQUENCY_SQL = """
SELECT field, count(*) AS updates, count(DISTINCT id) AS users FROM (
    SELECT DISTINCT rowid_, id, field FROM (
        SELECT row_number() OVER () AS rowid_, json_extract_string(payload, '$._id') AS id,
               unnest(json_keys(update_description, '$.updatedFields')) AS field
        FROM full_log
        WHERE object = 'users' AND update_description IS NOT NULL
          AND json_type(update_description, '$.updatedFields') = 'OBJECT'
    ) AS f
) AS g GROUP BY field
"""

COLLECTION_SPLIT_SQL = """
SELECT object, count(*) AS events, count(DISTINCT json_extract_string(payload, '$._id')) AS distinct_ids,
       min(source_ts) AS first_source_ts, max(source_ts) AS last_source_ts
FROM full_log GROUP BY object
"""

LATE_ARRIVALS_SQL = """
SELECT * FROM (
    SELECT path, line_no, uuid, json_extract_string(payload, '$._id') AS _id, source_ts,
           date_diff('minute', date_trunc('minute', source_ts),
                     strptime(regexp_extract(path, '(\\d{4}/\\d{2}/\\d{2}/\\d{2}/\\d{2})/[^/]+$', 1),
                              '%Y/%m/%d/%H/%M'))::BIGINT AS lateness_minutes
    FROM landed_log WHERE source_ts IS NOT NULL
) AS l WHERE lateness_minutes > 0
"""

DOMAIN_CASE_VARIANTS_SQL = """
SELECT lower(trim(email_domain)) AS normal_domain, list_sort(list(DISTINCT email_domain)) AS variants,
       count(*) AS rows
FROM users_without_pii WHERE email_domain IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT email_domain) > 1
"""

SMALL_GROUP_RISK_SQL = """
SELECT email_domain, age_group, country, count(DISTINCT _id) AS users
FROM users_without_pii WHERE is_current GROUP BY ALL HAVING count(DISTINCT _id) < 5
"""

INGESTION_LAG_HOURLY_SQL = """
SELECT date_trunc('hour', source_ts) AS hour, count(*) AS events,
       avg(epoch_us(read_ts - source_ts) / 1e6) AS avg_lag_s,
       max(epoch_us(read_ts - source_ts) / 1e6) AS max_lag_s,
       min(epoch_us(read_ts - source_ts) / 1e6) AS min_lag_s
FROM full_log WHERE object = 'users' AND read_ts IS NOT NULL AND source_ts IS NOT NULL
GROUP BY 1
"""


def late_corrections_ctes() -> str:
    """CTEs: the full log and its history, and ``before_history`` over the
    log without late lines."""
    from scdlake.plans.inputs import FULL_LOG_SQL, history_sql

    return FULL_LOG_SQL + r""",
before_log AS (
    SELECT uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys, source_metadata, payload,
           update_description, raw_json FROM cdc_log
    UNION ALL
    SELECT uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys, source_metadata, payload,
           update_description, raw_json FROM landed_log
    WHERE NOT coalesce(strptime(regexp_extract(path, '(\d{4}/\d{2}/\d{2}/\d{2}/\d{2})/[^/]+$', 1),
                                '%Y/%m/%d/%H/%M') > date_trunc('minute', source_ts), false)
),""" + history_sql("before_log", "before_") + "," + history_sql("full_log")


LATE_EVENT_CORRECTIONS_SQL = """
SELECT b._id, b.sort_key_1, b.sort_key_2, b.valid_to AS valid_to_before, a.valid_to AS valid_to_after,
       b.is_current AS is_current_before, a.is_current AS is_current_after
FROM (SELECT _id, sort_key_1, sort_key_2, arg_max_null(valid_to, surrogate_key) AS valid_to,
             arg_max_null(is_current, surrogate_key) AS is_current
      FROM before_history GROUP BY _id, sort_key_1, sort_key_2) AS b
JOIN (SELECT _id, sort_key_1, sort_key_2, arg_max_null(valid_to, surrogate_key) AS valid_to,
             arg_max_null(is_current, surrogate_key) AS is_current
      FROM history GROUP BY _id, sort_key_1, sort_key_2) AS a
  ON b._id IS NOT DISTINCT FROM a._id AND b.sort_key_1 IS NOT DISTINCT FROM a.sort_key_1
 AND b.sort_key_2 IS NOT DISTINCT FROM a.sort_key_2
WHERE b.valid_to IS DISTINCT FROM a.valid_to OR b.is_current IS DISTINCT FROM a.is_current
"""

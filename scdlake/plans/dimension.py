"""Jobs that use the user history as a dimension: orders by buyer, audit trail, retention, figures for release."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdlake import schemas
from scdlake.functions.events import sort_key
from scdlake.operators.dimension import field_audit, key_states, state_changes, with_version_at
from scdlake.operators.flatten import collection, flatten_changes, number
from scdlake.operators.history import history
from scdlake.operators.privacy import reduce_pii
from scdlake.plans import inputs
from scdlake.plans.inputs import DEFAULT_AS_OF, existing_log, full_history, full_log, full_reduced
from scdlake.session import stage

log_msg = logging.getLogger(__name__)

ATTRIBUTES = ["email_domain", "age_group", "country", "is_deleted"]
GROUPS = ["email_domain", "age_group", "country"]


def versioned_orders(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Every order event with its status, its sort keys and the user version valid at its time."""
    order = F.from_json("payload", "struct<_id: string, user_id: string, total: string, status: string>")
    events = collection(full_log(spark, root), "orders").select(
        "uuid", "source_ts", sort_key("sort_keys", 0).alias("sort_key_1"), sort_key("sort_keys", 1).alias("sort_key_2"), order.alias("o"))
    orders = events.select(
        "uuid", F.col("o._id").alias("order_id"), F.col("o.user_id").alias("user_id"), F.col("source_ts").alias("ordered_at"),
        number(F.col("o.total")).alias("total"), F.col("o.status").alias("status"), "sort_key_1", "sort_key_2")
    return with_version_at(orders, full_reduced(spark, root, as_of), "user_id", "ordered_at", ATTRIBUTES)


def order_user_versions(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each order event with what was known of its buyer when it was placed."""
    return versioned_orders(spark, root, as_of).drop("status", "sort_key_1", "sort_key_2")


def segment_revenue(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Orders, buyers and revenue of paid orders by the buyer's age group and country, with subtotals.

    An order counts once, by its latest event, however often it was delivered.
    """
    latest = F.struct("sort_key_1", "sort_key_2", "uuid", "ordered_at", "status", "user_id", "total", "age_group", "country")
    orders = versioned_orders(spark, root, as_of).where("order_id is not null").groupBy("order_id").agg(F.max(latest).alias("o")).select("o.*")
    level = F.grouping_id()
    return orders.where("status = 'paid'").cube("age_group", "country").agg(
        F.when(level == 0, "age_group,country").when(level == 1, "age_group").when(level == 2, "country").otherwise("all").alias("grouped_by"),
        F.count("*").alias("orders"), F.count_distinct("user_id").alias("buyers"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("revenue"),
    ).select("grouped_by", "age_group", "country", "orders", "buyers", "revenue")


def publish_user_changes(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The current users that loading the landed lines added, changed or removed, for copies kept elsewhere."""
    before = reduce_pii(history(flatten_changes(existing_log(spark, root))), as_of)
    return state_changes(before, full_reduced(spark, root, as_of), GROUPS)


def user_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """What changed in which user's document and when, with the old and the new value."""
    return field_audit(full_history(spark, root), [c for c in schemas.DOCUMENT_COLUMNS if c != "_id"])


def history_partition_sizes(spark: SparkSession, root: str, buckets: int = 64) -> DataFrame:
    """Versions, users and the busiest user's versions in each bucket of users, to size buckets from the data.

    Versions without a user are one user, alone in bucket -1.
    """
    bucket = F.coalesce(F.crc32(F.col("_id").cast("binary")) % buckets, F.lit(-1)).cast("bigint")
    users = full_history(spark, root).groupBy("_id").agg(F.count("*").alias("n"))
    return users.groupBy(bucket.alias("bucket")).agg(
        F.sum("n").alias("versions"), F.count("*").alias("users"), F.max("n").alias("largest_user"))


def anonymous_user_release(spark: SparkSession, root: str, k: int = 5, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Numbers of current users by attributes, where every row stands for ``k`` users at least.

    Users of smaller groups are counted again with one attribute fewer, until
    their group is large enough.  After the first count only groups are handled.
    """
    users = key_states(full_reduced(spark, root, as_of), GROUPS).select("state.*")
    left, released = stage(users.groupBy(*GROUPS).agg(F.count("*").alias("users")), "groups"), None
    for level in range(1, len(GROUPS) + 2):
        by = GROUPS[level - 1:]
        groups = left.groupBy(*by).agg(F.sum("users").alias("users")).where("users > 0")
        rows = groups.where(F.col("users") >= k).select(
            F.lit(level).alias("level"), *[(F.col(c) if c in by else F.lit(None).cast("string")).alias(c) for c in GROUPS], "users")
        released = rows if released is None else released.unionByName(rows)
        left = groups.where(F.col("users") < k)
    released = stage(released, "release")
    log_msg.info("%d users are in no released row", left.agg(F.coalesce(F.sum("users"), F.lit(0))).first()[0])
    return released


def signup_retention(spark: SparkSession, root: str, hours: tuple[int, ...] = (1, 3, 6, 12, 24)) -> DataFrame:
    """Of the users who signed up in each hour, how many still had their account some hours later.

    A user who leaves and comes back has left.  Users whose leaving has no time
    are not counted.  A row appears once its time has passed for the whole hour.
    """
    versions = stage(full_history(spark, root).where("_id is not null").select("_id", "surrogate_key", "change_type", "valid_from", "is_deleted"), "signups")
    users = versions.groupBy("_id").agg(
        F.min_by(F.struct("change_type", "valid_from"), "surrogate_key").alias("first"),
        F.min(F.when(F.col("is_deleted"), F.col("valid_from"))).alias("left_at"),
        F.count(F.when(F.col("is_deleted") & F.col("valid_from").isNull(), 1)).alias("untimed"))
    last = full_history(spark, root).agg(F.max("valid_from").alias("last"))
    later = F.make_dt_interval(hours=F.col("hours_later"))
    stayed = F.col("left_at").isNull() | (F.col("left_at") > F.col("signed_up") + later)
    counts = users.where("first.change_type = 'INSERT' and first.valid_from is not null and untimed = 0").select(
        F.col("first.valid_from").alias("signed_up"), "left_at", F.explode(F.array(*map(F.lit, hours))).alias("hours_later")
    ).groupBy(F.date_trunc("hour", "signed_up").cast("timestamp_ntz").alias("signup_hour"), "hours_later").agg(
        F.count("*").alias("signups"), F.count(F.when(stayed, 1)).alias("retained"))
    whole_hour = F.col("signup_hour") + F.make_dt_interval(hours=F.lit(1)) + later
    return counts.join(F.broadcast(last)).where(whole_hour <= F.col("last")).select(  # one row
        "signup_hour", "hours_later", "signups", "retained", (F.col("retained") / F.col("signups")).alias("share"))


# ---------------------------------------------------------------------------
# DuckDB SQL of the same jobs over the common table expressions of
# ``scdlake.plans.inputs``, used by the tests.  Intervals are compared here one
# by one, which the jobs avoid.
# ---------------------------------------------------------------------------

VERSIONED_ORDERS_SQL = """
versioned_orders AS (
    SELECT o.*, v.surrogate_key, v.email_domain, v.age_group, v.country, v.is_deleted
    FROM (SELECT row_number() OVER () AS n, uuid, json_extract_string(payload, '$._id') AS order_id,
                 json_extract_string(payload, '$.user_id') AS user_id, source_ts AS ordered_at,
                 try_cast(json_extract_string(payload, '$.total') AS DOUBLE) AS total,
                 json_extract_string(payload, '$.status') AS status,
                 try_cast(json_extract_string(sort_keys, '$[0]') AS BIGINT) AS k1,
                 try_cast(json_extract_string(sort_keys, '$[1]') AS BIGINT) AS k2
          FROM full_log WHERE object = 'orders') AS o
    LEFT JOIN users_without_pii AS v ON v._id = o.user_id AND v.valid_from <= o.ordered_at AND o.ordered_at < v.valid_to
    QUALIFY row_number() OVER (PARTITION BY o.n ORDER BY v.surrogate_key DESC NULLS LAST) = 1
)"""

ORDER_USER_VERSIONS_SQL = """
SELECT uuid, order_id, user_id, ordered_at, total, surrogate_key, email_domain, age_group, country, is_deleted FROM versioned_orders
"""

SEGMENT_REVENUE_SQL = """
SELECT CASE grouping(age_group, country) WHEN 0 THEN 'age_group,country' WHEN 1 THEN 'age_group' WHEN 2 THEN 'country' ELSE 'all' END AS grouped_by,
       age_group, country, count(*) AS orders, count(DISTINCT user_id) AS buyers, round(coalesce(sum(total), 0), 4) AS revenue
FROM (SELECT * FROM versioned_orders WHERE order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY k1 DESC NULLS LAST, k2 DESC NULLS LAST, uuid DESC NULLS LAST,
                                 ordered_at DESC NULLS LAST) = 1) AS latest
WHERE status = 'paid' GROUP BY CUBE (age_group, country)
"""

PUBLISH_USER_CHANGES_SQL = """
SELECT coalesce(a._id, b._id) AS _id, CASE WHEN b._id IS NULL THEN 'INSERT' WHEN a._id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
       a.email_domain, a.age_group, a.country
FROM (SELECT * FROM users_without_pii WHERE is_current AND _id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY _id ORDER BY surrogate_key DESC) = 1) AS a
FULL JOIN (SELECT _id, split_part(email, '@', 2) AS email_domain, country,
                  CASE WHEN birthday IS NOT NULL THEN printf('[%d-%d]', (2026 - year(birthday)) // 10 * 10, (2026 - year(birthday)) // 10 * 10 + 10) END AS age_group
           FROM before_history WHERE is_current AND _id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY _id ORDER BY surrogate_key DESC) = 1) AS b ON a._id = b._id
WHERE a._id IS NULL OR b._id IS NULL OR (a.email_domain, a.age_group, a.country) IS DISTINCT FROM (b.email_domain, b.age_group, b.country)
"""

USER_CHANGE_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT surrogate_key, _id, valid_from AS changed_at, '{c}' AS field, old::VARCHAR AS old_value, "{c}"::VARCHAR AS new_value
FROM (SELECT *, lag("{c}") OVER w AS old, lag(1) OVER w AS later FROM history WHERE is_deleted = false AND _id IS NOT NULL
      WINDOW w AS (PARTITION BY _id ORDER BY surrogate_key)) AS h
WHERE later = 1 AND old IS DISTINCT FROM "{c}"
""" for c in schemas.DOCUMENT_COLUMNS if c != "_id")

SIGNUP_RETENTION_SQL = """
SELECT date_trunc('hour', signed_up) AS signup_hour, h AS hours_later, count(*) AS signups,
       count(*) FILTER (WHERE left_at IS NULL OR left_at > signed_up + to_hours(h)) AS retained,
       count(*) FILTER (WHERE left_at IS NULL OR left_at > signed_up + to_hours(h)) / count(*) AS share
FROM (SELECT arg_min_null(valid_from, surrogate_key) AS signed_up, arg_min_null(change_type, surrogate_key) AS kind,
             min(valid_from) FILTER (WHERE is_deleted) AS left_at, count(*) FILTER (WHERE is_deleted AND valid_from IS NULL) AS untimed
      FROM history WHERE _id IS NOT NULL GROUP BY _id) AS u, (SELECT unnest([1, 3, 6, 12, 24])::INT AS h) AS hours
WHERE kind = 'INSERT' AND signed_up IS NOT NULL AND untimed = 0
GROUP BY 1, 2 HAVING date_trunc('hour', signed_up) + to_hours(h + 1) <= (SELECT max(valid_from) FROM history)
"""


def orders_ctes() -> str:
    return inputs.reduced_ctes() + "," + VERSIONED_ORDERS_SQL


def before_ctes() -> str:
    """The reduced table, and ``before_history`` over the existing log alone."""
    return inputs.reduced_ctes() + "," + inputs.history_sql("cdc_log", "before_")

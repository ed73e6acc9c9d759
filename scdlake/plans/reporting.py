"""Report jobs over the reduced table or the history of the full log."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdlake.operators import reports
from scdlake.plans.inputs import DEFAULT_AS_OF, full_reduced, lake_with_history

# The domain the share and top-country reports ask about.
DEFAULT_DOMAIN = "inbox.example"


def active_user_count(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct users whose latest version is current (not a delete)."""
    return reports.active_count(full_reduced(spark, root, as_of))


def domain_share(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN,
                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Percent of active rows on one e-mail domain, two decimals."""
    return reports.value_share(full_reduced(spark, root, as_of), "email_domain", domain)


def domain_distribution(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active rows per e-mail domain with grand total and share."""
    return reports.active_distribution(full_reduced(spark, root, as_of), "email_domain")


def country_distribution(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active rows per country with grand total and share."""
    return reports.active_distribution(full_reduced(spark, root, as_of), "country")


def age_group_distribution(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active rows per ten-year age group with grand total and share."""
    return reports.active_distribution(full_reduced(spark, root, as_of), "age_group")


def as_of_domain_distribution(spark: SparkSession, root: str,
                              at: dt.datetime = dt.datetime(2026, 2, 5, 22, 0, 0),
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """E-mail-domain distribution of the versions that existed at ``at``."""
    return reports.distribution(reports.as_of_rows(full_reduced(spark, root, as_of), at), "email_domain")


def top_countries(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN, k: int = 3,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ``k`` countries with most active rows on one e-mail domain."""
    return reports.top_groups(full_reduced(spark, root, as_of), "email_domain", domain, "country", k)


def changed_domain_users(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Users with more than one distinct e-mail domain over live versions."""
    return reports.changed_count(full_reduced(spark, root, as_of), "email_domain")


def changed_country_users(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Users with more than one distinct country over live versions."""
    return reports.changed_count(full_reduced(spark, root, as_of), "country")


def top_domain_transitions(spark: SparkSession, root: str, k: int = 5,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ``k`` commonest e-mail-domain changes between live versions."""
    return reports.top_transitions(full_reduced(spark, root, as_of), "email_domain",
                                   ("from_domain", "to_domain"), k)


def domain_transition_matrix(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every e-mail-domain change between live versions, with pairs and users."""
    return reports.transition_counts(full_reduced(spark, root, as_of), "email_domain",
                                     ("from_domain", "to_domain"))


def top_country_transitions(spark: SparkSession, root: str, k: int = 10,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ``k`` commonest relocations between live versions."""
    return reports.top_transitions(full_reduced(spark, root, as_of), "country",
                                   ("from_country", "to_country"), k)


def average_event_span(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Mean minutes between first and last event of users with several events."""
    return reports.average_span(full_reduced(spark, root, as_of))


def activity_spans(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per user: events, first and last event time, minute boundaries crossed."""
    return reports.activity_spans(full_reduced(spark, root, as_of))


def adhoc_sql_on_gold(spark: SparkSession, root: str, query: str | None = None,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """An analyst's SQL text over the reduced table, visible as
    ``users_without_pii``; the result is returned unchanged."""
    full_reduced(spark, root, as_of).createOrReplaceTempView("users_without_pii")
    text = query or (
        "SELECT is_current, is_deleted, count(*) AS n, count(DISTINCT _id) AS ids "
        "FROM users_without_pii GROUP BY is_current, is_deleted"
    )
    return spark.sql(text)


def user_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """All seven report questions answered from the reduced table, which is stored once before the first."""
    lake = lake_with_history(spark, root)
    lake.show(users_without_pii=lake.write_reduced(None, as_of))
    users = lake.reduced()
    none = F.lit(None)

    def rows(report: str, answer: DataFrame, value: str, item=none, item_to=none, share=none) -> DataFrame:
        return answer.select(F.lit(report).alias("report"), *[
            (F.col(c) if isinstance(c, str) else c).cast(kind).alias(name)
            for name, c, kind in (("item", item, "string"), ("item_to", item_to, "string"), ("value", value, "double"), ("share", share, "double"))])

    pair = ("from_domain", "to_domain")
    answers = [
        rows("active_user_count", reports.active_count(users), "active_users"),
        rows("domain_share", reports.value_share(users, "email_domain", DEFAULT_DOMAIN), "active_users_percentage", "email_domain"),
        rows("domain_distribution", reports.active_distribution(users, "email_domain"), "number_of_users", "email_domain", share="percentage"),
        rows("top_countries", reports.top_groups(users, "email_domain", DEFAULT_DOMAIN, "country", 3), "number_of_users", "country"),
        rows("changed_domain_users", reports.changed_count(users, "email_domain"), "total_number_of_users"),
        rows("top_domain_transitions", reports.top_transitions(users, "email_domain", pair, 5), "transition_count", *pair),
        rows("average_event_span", reports.average_span(users), "average_time_span_in_minutes"),
    ]
    return reduce(DataFrame.union, answers)


# ---------------------------------------------------------------------------
# DuckDB SQL of the same reports over the reduced table ``users_without_pii``
# (see ``scdlake.plans.inputs.REDUCED_SQL``), used by the tests.
# ---------------------------------------------------------------------------

ACTIVE_USER_COUNT_SQL = """
SELECT count(DISTINCT _id)::BIGINT AS active_users FROM users_without_pii WHERE is_current
"""

DOMAIN_SHARE_SQL = """
SELECT 'inbox.example' AS email_domain,
       ((20000 * n + total) // (2 * total)) / 100.0 AS active_users_percentage
FROM (SELECT count(*) FILTER (WHERE email_domain = 'inbox.example') AS n, count(*) AS total
      FROM users_without_pii WHERE is_current)
WHERE n > 0
"""


TOP_COUNTRIES_SQL = """
SELECT country, count(*)::BIGINT AS number_of_users
FROM users_without_pii WHERE is_current AND email_domain = 'inbox.example'
GROUP BY country
ORDER BY number_of_users DESC, country ASC NULLS LAST
LIMIT 3
"""


ACTIVITY_SPANS_SQL = """
SELECT _id, count(*)::BIGINT AS events, min(valid_from) AS first_event, max(valid_from) AS last_event,
       date_diff('minute', date_trunc('minute', min(valid_from)), date_trunc('minute', max(valid_from)))::BIGINT
           AS span_minutes
FROM users_without_pii WHERE _id IS NOT NULL GROUP BY _id
"""

AVERAGE_EVENT_SPAN_SQL = """
SELECT CASE WHEN count(s) > 0 THEN ((200 * sum(s) + count(s)) // (2 * count(s))) / 100.0 END
       AS average_time_span_in_minutes
FROM (
    SELECT date_diff('minute', date_trunc('minute', min(valid_from)), date_trunc('minute', max(valid_from))) AS s
    FROM users_without_pii GROUP BY _id HAVING count(*) > 1
) AS spans
"""

ADHOC_SQL_ON_GOLD_SQL = """
SELECT is_current, is_deleted, count(*) AS n, count(DISTINCT _id) AS ids
FROM users_without_pii GROUP BY is_current, is_deleted
"""

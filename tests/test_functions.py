"""Column functions on small made-up values."""

import datetime as dt

from pyspark.sql import functions as F

from scdlake.functions import (
    age_group,
    email_domain,
    event_time,
    folder_minute,
    minutes_crossed,
    sort_key,
    valid_date,
)
from scdlake.jobs import registry
from scdlake.operators.reports import rounded_ratio
from scdlake.session import use_utc


def one(spark, expr, schema, *row):
    use_utc(spark)
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_email_domain(spark):
    s = "e string"
    assert one(spark, email_domain("e"), s, "a@gmail.com") == "gmail.com"
    assert one(spark, email_domain("e"), s, "a@b@c") == "b"
    assert one(spark, email_domain("e"), s, " a@X.example ") == "X.example "
    assert one(spark, email_domain("e"), s, "no-at-sign") == ""
    assert one(spark, email_domain("e"), s, None) is None


def test_age_group_counts_calendar_years(spark):
    as_of = dt.date(2026, 3, 1)
    s = "b date"
    assert one(spark, age_group("b", as_of), s, dt.date(1996, 12, 31)) == "[30-40]"
    assert one(spark, age_group("b", as_of), s, dt.date(2000, 1, 1)) == "[20-30]"
    assert one(spark, age_group("b", as_of), s, dt.date(2026, 1, 1)) == "[0-10]"
    assert one(spark, age_group("b", as_of), s, None) is None


def test_minutes_crossed(spark):
    s = "a timestamp_ntz, b timestamp_ntz"
    a = dt.datetime(2026, 3, 1, 10, 0, 59)
    assert one(spark, minutes_crossed("a", "b"), s, a, dt.datetime(2026, 3, 1, 10, 1, 1)) == 1
    assert one(spark, minutes_crossed("a", "b"), s, a, dt.datetime(2026, 3, 1, 10, 0, 1)) == 0
    assert one(spark, minutes_crossed("a", "b"), s, None, None) is None


def test_event_time_and_dates(spark):
    s = "t string"
    assert one(spark, event_time("t"), s, "2026-02-05T17:20:57.392957+01:00") == dt.datetime(2026, 2, 5, 16, 20, 57, 392957)
    assert one(spark, event_time("t"), s, "2026-02-05T16:20:57Z") == dt.datetime(2026, 2, 5, 16, 20, 57)
    assert one(spark, event_time("t"), s, "not a time") is None
    assert one(spark, valid_date("t"), s, "1990-02-30") is None
    assert one(spark, valid_date("t"), s, "05.01.1990") is None
    assert one(spark, valid_date("t"), s, "1990-01-05") == dt.date(1990, 1, 5)


def test_sort_keys_and_folder_minute(spark):
    s = "k string"
    assert one(spark, sort_key("k", 1), s, "[1770304857,11000]") == 11000
    assert one(spark, sort_key("k", 1), s, "[1770304857]") is None
    assert one(spark, folder_minute("k"), s, "users/2026/02/05/16/38/events-1.jsonl") == dt.datetime(2026, 2, 5, 16, 38)
    assert one(spark, folder_minute("k"), s, "elsewhere/events-1.jsonl") is None


def test_rounded_ratio_rounds_halves_up_exactly(spark):
    s = "n bigint, d bigint"
    assert one(spark, rounded_ratio(F.col("n"), F.col("d"), scale=1), s, 1005, 1000) == 1.01
    assert one(spark, rounded_ratio(F.col("n"), F.col("d")), s, 1, 8) == 12.5
    assert one(spark, rounded_ratio(F.col("n"), F.col("d")), s, 1, 3) == 33.33


def test_job_registry_lists_the_jobs():
    jobs = registry()
    assert {"scd2_history", "pii_free_users", "domain_distribution", "ingest_minute_run"} <= set(jobs)

"""Approximate jobs within their stated error of the exact answers (sf0.01)."""

import math

import pytest
from pyspark.sql import functions as F

from scdlake.operators import reports
from scdlake.plans import inspection as I
from scdlake.plans.inputs import full_history, full_log, full_reduced


@pytest.fixture(scope="module")
def reduced(spark, medium_root):
    return full_reduced(spark, medium_root)


def test_approx_active_users(spark, medium_root, reduced):
    exact = reports.active_count(reduced).first()[0]
    got = I.approx_active_users(spark, medium_root).first()[0]
    assert got >= 0 and abs(got - exact) <= 0.02 * exact


def test_approx_daily_distinct_users(spark, medium_root):
    h = full_history(spark, medium_root).where(F.col("valid_from").isNotNull())
    exact = {r[0]: r[1] for r in h.groupBy(F.to_date("valid_from")).agg(F.count_distinct("_id")).collect()}
    got = {r[0]: r[1] for r in I.approx_daily_distinct_users(spark, medium_root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n


def test_approx_top_domains(spark, medium_root, reduced):
    act = reports.active_rows(reduced)
    n = act.count()
    exact = {r[0]: r[1] for r in act.where(F.col("email_domain").isNotNull()).groupBy("email_domain").count().collect()}
    got = {r[0]: r[1] for r in I.approx_top_domains(spark, medium_root).collect()}
    for d, c in exact.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.005 * n:
            assert d not in got
    for d, c in got.items():
        assert abs(c - exact[d]) <= 0.001 * n


def _rank_ok(values, qs, got):
    values = sorted(values)
    n = len(values)
    for q, v in got:
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (q, v)


def test_approx_span_quantiles(spark, medium_root, reduced):
    spans = reports.activity_spans(reduced).where("events > 1 AND span_minutes IS NOT NULL")
    values = [r[0] for r in spans.select("span_minutes").collect()]
    got = [(r.quantile, r.span_minutes) for r in I.approx_span_quantiles(spark, medium_root).collect()]
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    _rank_ok(values, [0.5, 0.9, 0.99], got)


def test_approx_lag_quantiles(spark, medium_root):
    from scdlake.functions.events import seconds_between

    log = full_log(spark, medium_root).where("object = 'users' AND read_ts IS NOT NULL AND source_ts IS NOT NULL")
    values = [r[0] for r in log.select(seconds_between("source_ts", "read_ts")).collect()]
    got = [(r.quantile, r.lag_s) for r in I.approx_lag_quantiles(spark, medium_root).collect()]
    _rank_ok(values, [0.5, 0.95, 0.99], got)


def test_sampled_domain_share_is_a_percentage(spark, medium_root):
    rows = I.sampled_domain_share(spark, medium_root).collect()
    assert len(rows) == 1 and rows[0].email_domain == "inbox.example"
    assert 0.0 <= rows[0].approx_percentage <= 100.0

"""The whole chain on hand-made events with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scdlake import schemas
from scdlake.operators import reports
from scdlake.operators.envelope import lines_to_log, quarantine
from scdlake.operators.flatten import flatten_changes
from scdlake.operators.history import history
from scdlake.operators.privacy import reduce_pii
from scdlake.session import use_utc
from tests.fixtures import AS_OF, edge_lines
from tests.oracle import spark_rows


@pytest.fixture(scope="module")
def layers(spark):
    use_utc(spark)
    lines = spark.createDataFrame(edge_lines(), schemas.LINES)
    log = lines_to_log(lines)
    h = history(flatten_changes(log))
    g = reduce_pii(h, AS_OF)
    return {"log": log, "history": h, "reduced": g, "lines": lines}


def rows(df):
    return [tuple(r) for r in spark_rows(df)[1]]


def test_log_has_every_event(layers):
    assert layers["log"].count() == 15
    assert quarantine(layers["lines"]).count() == 0


def test_history_keys_and_current_rows(layers):
    h = rows(layers["history"].orderBy("surrogate_key").select("surrogate_key", "_id", "is_current"))
    assert [k for k, _, _ in h] == list(range(1, 15))
    assert [k for k, _, c in h if c] == [2, 7, 10, 11, 12, 14]


def test_delete_closes_predecessor_and_stays_open(layers):
    h = {r[0]: r for r in rows(layers["history"].select("surrogate_key", "valid_from", "valid_to", "is_current"))}
    assert h[3][2] == dt.datetime(2026, 3, 1, 10, 5, 0)
    assert h[4][2] == dt.datetime(9999, 12, 31) and not h[4][3]
    assert h[5][2] == dt.datetime(9999, 12, 31) and not h[5][3]


def test_age_groups(layers):
    g = dict(rows(layers["reduced"].select("surrogate_key", "age_group")))
    assert g[1] == "[30-40]" and g[3] == "[40-50]" and g[8] == "[20-30]"
    assert g[11] == "[50-60]" and g[12] == "[30-40]" and g[13] == "[40-50]"
    assert g[6] is None and g[4] is None


def test_reports(layers):
    g = layers["reduced"]
    assert rows(reports.active_count(g)) == [(6,)]
    assert rows(reports.value_share(g, "email_domain", "gmail.com")) == [("gmail.com", 50.0)]
    dist = rows(reports.active_distribution(g, "email_domain").select("email_domain", "number_of_users",
                                                                       "total_users"))
    assert dist == [("", 1, 6), ("gmail.com", 3, 6), ("yahoo.com", 1, 6), (None, 1, 6)]
    assert rows(reports.top_groups(g, "email_domain", "gmail.com", "country", 3)) == [("DE", 2), ("CH", 1)]
    assert rows(reports.changed_count(g, "email_domain")) == [(3,)]
    top = rows(reports.top_transitions(g, "email_domain", ("from_domain", "to_domain"), 5))
    assert top == [("gmail.com", "yahoo.com", 1), ("icloud.com", "gmail.com", 1), ("outlook.com", "gmail.com", 1)]
    assert rows(reports.average_span(g)) == [(2.2,)]


def test_input_order_does_not_change_history(spark, layers):
    shuffled = layers["lines"].orderBy(F.rand(7)).repartition(3)
    again = history(flatten_changes(lines_to_log(shuffled)))
    assert sorted(rows(again)) == sorted(rows(layers["history"]))

"""Jobs on the history as a dimension: against DuckDB SQL, and on hand-worked rows made up for the tests."""

import datetime as dt
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scdlake.operators import dimension as operators
from scdlake.plans import dimension as D
from scdlake.plans import inputs, reporting
from tests.oracle import assert_matches, spark_rows

CASES = [
    ("order_user_versions", D.order_user_versions, D.orders_ctes(), D.ORDER_USER_VERSIONS_SQL),
    ("segment_revenue", lambda spark, root: D.segment_revenue(spark, root).withColumn("revenue", F.round("revenue", 4)), D.orders_ctes(), D.SEGMENT_REVENUE_SQL),
    ("publish_user_changes", D.publish_user_changes, D.before_ctes(), D.PUBLISH_USER_CHANGES_SQL),
    ("user_change_audit", D.user_change_audit, inputs.history_ctes(), D.USER_CHANGE_AUDIT_SQL),
    ("signup_retention", D.signup_retention, inputs.history_ctes(), D.SIGNUP_RETENTION_SQL),
]


@pytest.mark.parametrize("name,job,ctes,body", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, medium_root, name, job, ctes, body):
    assert_matches(job(spark, medium_root), inputs.sql_with(ctes, body), medium_root)


def test_version_at_a_moment(spark, monkeypatch):
    monkeypatch.setattr(operators, "VERSION_BLOCK", 7)  # so that the busy user is spread over many blocks
    at = lambda m: None if m is None else dt.datetime(2026, 3, 1) + dt.timedelta(minutes=m)
    end = dt.datetime(9999, 12, 31)
    # The second version of a begins before the first: their intervals overlap. That of c has no time.
    versions = [("a", 1, at(10), at(5), "x"), ("a", 2, at(5), at(20), "y"), ("a", 3, at(20), end, "z"), ("b", 4, at(0), at(0), "p"), ("b", 5, at(0), end, "q"), ("c", 6, None, end, "r")]
    versions += [("busy", 100 + i, at(i), at(i + 1), str(i)) for i in range(60)]
    facts = [("a", 4), ("a", 5), ("a", 12), ("a", 12), ("a", 20), ("b", 0), ("c", 3), ("d", 3), (None, 3), ("a", None), *[("busy", i) for i in range(0, 60, 2)]]
    out = operators.with_version_at(
        spark.createDataFrame([(k, at(m)) for k, m in facts], "k string, t timestamp_ntz"),
        spark.createDataFrame(versions, "_id string, surrogate_key long, valid_from timestamp_ntz, valid_to timestamp_ntz, v string"), "k", "t", ["v"])
    got = Counter((r.k, r.t, r.v) for r in out.collect())
    expected = [("a", 4, None), ("a", 5, "y"), ("a", 12, "y"), ("a", 12, "y"), ("a", 20, "z"), ("b", 0, "q"), ("c", 3, None), ("d", 3, None), (None, 3, None), ("a", None, None)]
    assert got == Counter((k, at(m), v) for k, m, v in [*expected, *[("busy", i, str(i)) for i in range(0, 60, 2)]])


def test_partition_sizes(spark, medium_root):
    users = Counter(r._id for r in inputs.full_history(spark, medium_root).select("_id").collect())
    buckets = defaultdict(list)
    for user, n in users.items():
        buckets[-1 if user is None else zlib.crc32(user.encode()) % 64].append(n)
    found = {r.bucket: (r.versions, r.users, r.largest_user) for r in D.history_partition_sizes(spark, medium_root).collect()}
    assert found == {b: (sum(n), len(n), max(n)) for b, n in buckets.items()}


def test_released_groups_stand_for_enough_users(spark, medium_root):
    users = {}
    for r in inputs.full_reduced(spark, medium_root).where("is_current and _id is not null").select("surrogate_key", "_id", *D.GROUPS).collect():
        users[r._id] = max(users.get(r._id, (0,)), (r.surrogate_key, r.email_domain, r.age_group, r.country), key=lambda x: x[0])
    left, expected = [v[1:] for v in users.values()], {}
    for level in range(1, 5):
        sizes = Counter(v[level - 1:] for v in left)
        expected |= {(level, *(None,) * (level - 1), *group): n for group, n in sizes.items() if n >= 5}
        left = [v for v in left if sizes[v[level - 1:]] < 5]
    found = {tuple(r)[:4]: r.users for r in D.anonymous_user_release(spark, medium_root).collect()}
    assert found == expected and len(left) < 5


def test_user_report_has_the_answers_of_the_seven_reports(spark, medium_root):
    _, report = spark_rows(reporting.user_report(spark, medium_root))
    rows = defaultdict(list)
    for name, *rest in report:
        rows[name].append(tuple(rest))
    for name, items, values in (
        ("active_user_count", 0, 1), ("domain_share", 1, 1), ("domain_distribution", 1, 1), ("top_countries", 1, 1), ("changed_domain_users", 0, 1),
        ("top_domain_transitions", 2, 1), ("average_event_span", 0, 1),
    ):
        _, single = spark_rows(getattr(reporting, name)(spark, medium_root))
        share = lambda r: r[3] if name == "domain_distribution" else None
        expected = [(*(r[:items] + (None, None))[:2], float(r[items]), share(r)) for r in single]
        assert Counter(rows.pop(name)) == Counter(expected), name
    assert not rows
    plan = reporting.user_report(spark, medium_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "LogicalRDD" not in plan  # nothing but the stored table is read

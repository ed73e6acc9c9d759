"""Reports over a small history whose answers are worked out by hand; all users are invented."""

import datetime as dt

import pytest

from scdlake.operators import reports

T = [dt.datetime(2026, 1, 1, h) for h in range(6)]
END = dt.datetime(9999, 12, 31)


@pytest.fixture(scope="module")
def users(spark):
    rows = [  # key, user, domain, from, to, current, deleted
        (1, "a", "x.org", T[0], T[2], False, False), (2, "a", "y.org", T[2], T[3], False, False), (3, "a", "x.org", T[3], END, True, False),
        (4, "b", "x.org", T[0], T[1], False, False), (5, "b", None, T[1], T[4], False, False), (6, "b", "y.org", T[4], T[5], False, False),
        (7, "b", None, T[5], END, False, True), (8, "c", None, T[1], END, True, False), (9, "d", "x.org", T[2], END, True, False),
    ]
    return spark.createDataFrame(rows, "surrogate_key long, _id string, domain string, valid_from timestamp_ntz, "
                                       "valid_to timestamp_ntz, is_current boolean, is_deleted boolean")


def test_distribution_of_current_rows(users):
    found = [tuple(r) for r in reports.active_distribution(users, "domain").collect()]
    assert found == [("x.org", 2, 3, 2 / 3), (None, 1, 3, 1 / 3)]


def test_distribution_at_an_instant(users):
    found = [tuple(r)[:3] for r in reports.distribution(reports.as_of_rows(users, T[2]), "domain").collect()]
    assert found == [("x.org", 1, 4), ("y.org", 1, 4), (None, 2, 4)]


def test_changes_count_deleted_users_and_skip_missing_values(users):
    assert reports.changed_count(users, "domain").first()[0] == 2
    found = [tuple(r) for r in reports.top_transitions(users, "domain", ("old", "new")).collect()]
    assert found == [("x.org", "y.org", 2), ("y.org", "x.org", 1)]

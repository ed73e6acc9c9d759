"""The history against a brute-force rebuild of its rules in Python, on
generated change rows with a busy key, NULL sort keys, NULL times, NULL
delete flags and exact duplicates."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scdlake.operators.flatten import CHANGE_COLUMNS
from scdlake.operators.history import history

END = dt.datetime(9999, 12, 31)
T0 = dt.datetime(2026, 2, 5, 12, 0, 0)

change = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.integers(0, 3000)),
    st.one_of(st.none(), st.integers(0, 40)),
    st.sampled_from([True, False, False, None]),
)


def to_rows(items):
    rows = []
    for i, (key, sk1, sk2, minute, deleted) in enumerate(items):
        rows.append(dict(
            uuid=f"u{i:04d}", _id=key, email=f"x{i}@d{i % 3}.example", change_type="UPDATE", is_deleted=deleted,
            sort_keys=None if sk1 is None else f"[{sk1},{sk2}]", sort_key_1=sk1, sort_key_2=sk2,
            source_ts=None if minute is None else T0 + dt.timedelta(minutes=minute),
        ))
    return rows


def brute_force(rows):
    def nl(v):
        return (v is None, v if v is not None else 0)

    ordered = sorted(rows, key=lambda r: (r["_id"] is None, r["_id"] or "", nl(r["sort_key_1"]),
                                          nl(r["sort_key_2"]), r["uuid"], r["source_ts"] is None,
                                          r["source_ts"] or T0))
    out = []
    for n, r in enumerate(ordered, start=1):
        later = [x for x in ordered[n:] if x["_id"] == r["_id"]]
        nxt = later[0]["source_ts"] if later else None
        out.append((n, r["_id"], r["uuid"], r["source_ts"], nxt or END, nxt is None and r["is_deleted"] is False))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=60), st.lists(st.integers(0, 59), max_size=8))
def test_history_matches_its_rules(spark, items, copies):
    rows = to_rows(items)
    # redeliveries: exact copies of some rows
    rows += [dict(rows[i]) for i in copies if i < len(rows)]
    schema = ("uuid string, _id string, email string, change_type string, is_deleted boolean, "
              "sort_keys string, sort_key_1 bigint, sort_key_2 bigint, source_ts timestamp_ntz")
    df = spark.createDataFrame([tuple(r[c] for c in [
        "uuid", "_id", "email", "change_type", "is_deleted", "sort_keys", "sort_key_1", "sort_key_2", "source_ts"])
        for r in rows], schema)
    from pyspark.sql import functions as F

    for c in CHANGE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double" if c in ("latitude", "longitude") else
                                                   "date" if c == "birthday" else "string"))
    h = history(df.select(*CHANGE_COLUMNS))
    got = sorted((r.surrogate_key, r._id, r.valid_from, r.valid_to, r.is_current)
                 for r in h.select("surrogate_key", "_id", "valid_from", "valid_to", "is_current").collect())
    want = sorted((n, k, f, t, c) for n, k, _, f, t, c in brute_force(rows))
    assert got == want

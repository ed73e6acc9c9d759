"""The end-to-end refresh: result, sort order and reruns after failure."""

import datetime as dt
import json
import tempfile
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scdlake import schemas
from scdlake.operators.envelope import KIND_EVENT, line_kind
from scdlake.plans import inputs
from scdlake.operators.flatten import flatten_changes
from scdlake.operators.history import history
from scdlake.plans.lake import Lake
from scdlake.plans.refresh import ERASE_DELETED_USERS_SQL, erase_deleted_users, full_refresh, safe_table_refresh, stable_version_keys
from scdlake.sources.snapshots import Snapshots
from tests.fixtures import event
from tests.oracle import assert_matches, spark_rows

AT = dt.datetime(2026, 3, 1, 11)


def test_full_refresh_equals_reduced_table(spark, medium_root):
    assert_matches(full_refresh(spark, medium_root), inputs.sql_with(inputs.reduced_ctes(),
                   "SELECT * FROM users_without_pii"), medium_root)


def test_rerun_does_not_append_twice(spark, small_root):
    lake_path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake"
    lake = Lake(spark, lake_path, base_log=[inputs.existing_log(spark, small_root)])
    lines = inputs.landing_lines(spark, small_root)
    first = lake.load(lines, "batch-1")
    # a failure after the load, then the whole job again
    again = lake.load(lines, "batch-1")
    assert first == again
    assert lake.log().count() == inputs.existing_log(spark, small_root).count() + first["rows_inserted"]
    lake.rebuild(dt.date(2026, 3, 1))
    lake.rebuild(dt.date(2026, 3, 1))
    reduced = lake.reduced()
    assert reduced.count() == lake.history().count()


def test_written_history_is_sorted(spark, small_root):
    lake_path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake"
    lake = Lake(spark, lake_path, base_log=[inputs.existing_log(spark, small_root)])
    lake.load(inputs.landing_lines(spark, small_root), "all")
    lake.rebuild(dt.date(2026, 3, 1))
    h = lake.history().withColumn("f", F.input_file_name())
    _, rows = spark_rows(h.select("f", "_id", "surrogate_key"))
    by_file = {}
    for f, i, k in rows:
        by_file.setdefault(f, []).append((k,))
    for f, keys in by_file.items():
        assert keys == sorted(keys), f


def test_batch_and_stream_share_the_record_of_loaded_files(spark, small_root):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake")
    lines = inputs.landing_lines(spark, small_root)
    some = lines.where("path < 'users/2026/02/05/20'")
    first = lake.load(some, "batch")
    rest = lake.load(lines, "stream-1", only_new=True)
    assert first["rows_inserted"] > 0 and rest["rows_inserted"] > 0
    # a micro-batch that is replayed replaces its own rows, and a further one finds nothing new
    assert lake.load(lines, "stream-1", only_new=True) == rest
    assert lake.load(lines, "stream-2", only_new=True) == {"rows_inserted": 0, "quarantined": 0}
    assert lake.appended().count() == first["rows_inserted"] + rest["rows_inserted"] == lines.where(line_kind() == KIND_EVENT).count()


def lake_of(spark, *loads):
    """A lake with loads of made-up events; each is (time in minutes, user, kind)."""
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake")
    for i, events in enumerate(loads):
        lake.load(event_lines(spark, i, events), f"load-{i}")
    return lake


def event_lines(spark, load, events):
    rows = []
    for n, (minute, user, kind) in enumerate(events):
        e = event(1000 * load + n, user, kind, f"10:{minute:02d}:00", (60 * minute, 1), f"{user}{minute}@mail.example", "DE", None, obj="users")
        rows.append((f"users/2026/03/01/11/{load:02d}/events-a.jsonl", n + 1, AT, json.dumps(e)))
    return spark.createDataFrame(rows, schemas.LINES)


def versions(lake):
    _, rows = spark_rows(lake.history().select("surrogate_key", "_id", "valid_from", "valid_to", "is_current"))
    minute = lambda t: None if t.year == 9999 else t.minute
    return sorted((k, i, minute(a), minute(b), c) for k, i, a, b, c in rows)


def test_tables_are_right_after_each_load(spark):
    lake = lake_of(spark, [(1, "a", "INSERT"), (9, "a", "UPDATE"), (3, "b", "INSERT")])
    day = dt.date(2026, 3, 1)
    lake.refresh_after("load-0", day)
    assert versions(lake) == [(1, "a", 1, 9, False), (2, "a", 9, None, True), (3, "b", 3, None, True)]
    before = lake.snapshots.version()
    lake.load(event_lines(spark, 1, []), "load-1")
    assert lake.refresh_after("load-1", day) is None  # nothing loaded, nothing rebuilt
    assert lake.snapshots.version().tables["users"] == before.tables["users"]
    # A late event of a changes its first version; keys published before stay as they are.
    lake.load(event_lines(spark, 2, [(5, "a", "UPDATE"), (7, "c", "INSERT"), (8, "c", "DELETE")]), "load-2")
    lake.refresh_after("load-2", day)
    assert versions(lake) == [(1, "a", 1, 5, False), (2, "a", 9, None, True), (3, "b", 3, None, True), (4, "a", 5, 9, False),
                              (5, "c", 7, 8, False), (6, "c", 8, None, False)]
    assert lake.reduced().count() == 6 and lake.reduced().where("is_current").count() == 2


def test_lasting_keys(spark, medium_root):
    _, published = spark_rows(history(flatten_changes(inputs.existing_log(spark, medium_root))).drop("valid_to", "is_current"))
    table = stable_version_keys(spark, medium_root)
    _, kept = spark_rows(table.where(F.col("surrogate_key") <= len(published)).drop("valid_to", "is_current"))
    assert sorted(published, key=lambda r: r[0]) == sorted(kept, key=lambda r: r[0])
    assert table.select("surrogate_key").distinct().count() == table.agg(F.max("surrogate_key")).first()[0]
    sql = inputs.sql_with(inputs.history_ctes(), "SELECT * EXCLUDE (surrogate_key) FROM history")
    assert_matches(table.drop("surrogate_key"), sql, medium_root)


def test_a_stopped_refresh_changes_nothing(spark, small_root):
    seen = {(r[0], r[1]): r[2:] for r in spark_rows(safe_table_refresh(spark, small_root))[1]}
    assert len(seen) == 6 and seen[1, "users"] == seen[2, "users"] != seen[3, "users"]
    assert all(seen[i, "users"] == seen[i, "users_without_pii"] for i in (1, 2, 3))


def test_two_changes_at_once_are_refused(spark):
    store = Snapshots(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = store.version()
    store.publish(first, {"t": {"all": ["a"]}}, {})
    with pytest.raises(RuntimeError):
        store.publish(first, {"t": {"all": ["b"]}}, {})
    assert store.version().paths("t") == ["a"] and store.version(1).number == 1


def test_erasure(spark):
    lake = lake_of(spark, [(1, "a", "INSERT"), (2, "b", "INSERT"), (3, "a", "DELETE"), (4, "b", "DELETE"), (6, "b", "INSERT")], [(5, "c", "INSERT")])
    day = dt.date(2026, 3, 1)
    lake.rebuild(day)
    history, untouched = versions(lake), lake.snapshots.version().tables["log"]["load-1"]
    result = lake.erase_deleted(day)
    assert (result["users_erased"], result["rows_erased"]) == (1, 2)
    rows = {(r.payload, r.raw_json is None) for r in lake.log().collect() if json.loads(r.payload)["_id"] == "a"}
    assert rows == {('{"_id":"a"}', True)}
    assert lake.log().count() == 6 and lake.log().where("raw_json is not null").count() == 4
    assert versions(lake) == history and lake.history().where("_id = 'a' and email is not null").isEmpty()
    assert lake.snapshots.version().tables["log"]["load-1"] == untouched  # a file without erased users is not written anew
    number = lake.snapshots.version().number
    assert lake.erase_deleted(day)["rows_erased"] == 0 and lake.snapshots.version().number == number


def test_erased_files_are_compressed_like_others(spark):
    lake = lake_of(spark, [(1, "a", "INSERT"), (2, "a", "DELETE")], [(3, "c", "INSERT")])
    lake.rebuild(dt.date(2026, 3, 1))
    lake.erase_deleted(dt.date(2026, 3, 1))
    files = [unquote(urlsplit(f).path) for f in lake.appended().inputFiles()]
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_sorted_writes_report_the_rows_they_wrote(spark, small_root):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake", base_log=[inputs.existing_log(spark, small_root)])
    facts = lake.rebuild(dt.date(2026, 3, 1))
    assert facts["users_rows"] == lake.history().count() == facts["users_without_pii_rows"] == lake.reduced().count()
    assert lake.snapshots.version().facts == facts


def test_erased_log(spark, medium_root):
    sql = inputs.sql_with(inputs.log_ctes() + "," + inputs.changes_sql("full_log"), ERASE_DELETED_USERS_SQL)
    assert_matches(erase_deleted_users(spark, medium_root), sql, medium_root)

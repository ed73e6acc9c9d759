"""Landing paths, scans of real files and classification of dirty lines.
The lines below are made up for the tests."""

import datetime as dt
import os
import tempfile

from scdlake import schemas
from scdlake.functions.events import minute_folder
from scdlake.operators.envelope import classify_lines, lines_to_log, quarantine
from scdlake.plans.lake import Lake
from scdlake.session import use_utc
from scdlake.sources.landing import minute_glob, range_glob, read_files, read_lines


def test_minute_folder_is_zero_padded_and_ignores_seconds():
    assert minute_folder(dt.datetime(2026, 3, 9, 4, 5, 58)) == "users/2026/03/09/04/05/"
    assert minute_folder(dt.datetime(2025, 11, 20, 23, 0, 7)) == "users/2025/11/20/23/00/"
    assert minute_glob("/l", dt.datetime(2025, 11, 20, 23, 0, 7)) == "/l/users/2025/11/20/23/00/events-*.jsonl"


def test_range_glob_collapses_whole_hours():
    g = range_glob("/l", dt.datetime(2026, 2, 5, 10, 58), dt.datetime(2026, 2, 5, 12, 1))
    assert g == "/l/users/{2026/02/05/10/58,2026/02/05/10/59,2026/02/05/11/*,2026/02/05/12/00}/events-*.jsonl"


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


EVENT = '{"uuid": "u1", "source_timestamp": "2026-02-05T17:20:57.5+01:00", "object": "users", "payload": {"_id": "x"}}'


def test_read_files_keeps_line_positions_and_tolerates_gaps(spark):
    use_utc(spark)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "users/2026/02/05/10/58/events-1.jsonl", EVENT + "\n\n" + '{"uuid": "u2"' + "\n")
    _write(root, "users/2026/02/05/11/30/events-1.jsonl", EVENT + "\r\n")
    glob = range_glob(root, dt.datetime(2026, 2, 5, 10, 57), dt.datetime(2026, 2, 5, 12, 0))
    lines = read_files(spark, glob, root=root)
    got = sorted((r.path, r.line_no) for r in lines.collect())
    assert got == [("users/2026/02/05/10/58/events-1.jsonl", 1), ("users/2026/02/05/10/58/events-1.jsonl", 2),
                   ("users/2026/02/05/10/58/events-1.jsonl", 3), ("users/2026/02/05/11/30/events-1.jsonl", 1)]
    kinds = sorted(r.kind for r in classify_lines(lines).collect())
    assert kinds == ["blank", "event", "event", "malformed"]
    log = lines_to_log(lines).collect()
    assert {r.source_ts for r in log} == {dt.datetime(2026, 2, 5, 16, 20, 57, 500000)}


def test_missing_folder_gives_no_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert read_files(spark, minute_glob(root, dt.datetime(2026, 2, 5, 10, 0)), root=root).count() == 0


def test_dirty_lines(spark):
    use_utc(spark)
    landed = dt.datetime(2026, 2, 5, 11, 0)
    texts = ["", "   \t", EVENT, EVENT + "\r", EVENT + " trailing", EVENT + EVENT, "[1, 2]", "null", '"text"',
             EVENT[:40], '{"a": 1, "a": 2}']
    lines = spark.createDataFrame([("users/2026/02/05/10/00/events-x.jsonl", i + 1, landed, t)
                                   for i, t in enumerate(texts)], schemas.LINES)
    kinds = [r.kind for r in classify_lines(lines).orderBy("line_no").collect()]
    assert kinds == ["blank", "blank", "event", "event", "malformed", "malformed", "not_object", "not_object",
                     "not_object", "malformed", "event"]
    reasons = sorted((r.line_no, r.reason) for r in quarantine(lines).collect())
    assert reasons == [(5, "malformed"), (6, "malformed"), (7, "not_object"), (8, "not_object"),
                       (9, "not_object"), (10, "malformed")]


def test_only_complete_standard_json_is_an_event(spark):
    bad = ['{"uuid":"x"}]', '{"uuid":"x"}] garbage', '{"a":1}],[2', "{'uuid':'x'}", '{"a":"\t"}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":']
    good = ['{"uuid":"x"}', ' {"a":[1,{"b":"]"}]}\r', "{}"]
    rows = spark.createDataFrame([(x,) for x in bad + good + ["7", "[1]"]], "line string")
    kinds = [r.kind for r in classify_lines(rows).collect()]
    assert kinds == ["malformed"] * len(bad) + ["event"] * len(good) + ["not_object"] * 2


def test_a_file_read_in_parts_keeps_its_line_numbers(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = [EVENT.replace("u1", f"u{i}") if i % 7 else ("" if i % 2 else "{broken" + "x" * i) for i in range(1, 800)]
    for name in "ab":
        _write(root, f"{name}.jsonl", "\n".join(texts) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lake = Lake(spark, root + "/lake")
        lines = read_lines(spark, f"{root}/*.jsonl")
        assert lines.rdd.getNumPartitions() > 10
        lake.load(lines, "all")
        events = sorted((r.path[-7:], r.line_no, r.uuid) for r in lake.landed().collect())
        bad = sorted((r.path[-7:], r.line_no, r.line) for r in lake.quarantine().collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = ("a.jsonl", "b.jsonl")
    assert events == [(f, i, f"u{i}") for f in files for i in range(1, 800) if i % 7]
    assert bad == [(f, i, texts[i - 1]) for f in files for i in range(1, 800) if i % 14 == 0]

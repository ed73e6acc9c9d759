"""Streaming ingestion over files the test writes itself (made-up events)."""

import datetime as dt
import os
import tempfile

from scdlake.plans.refresh import Lake
from scdlake.streaming import jobs
from tests.fixtures import edge_lines

DRAIN = {"availableNow": True}


def _write(root, path, lines):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w", encoding="utf-8") as f:
        f.write("".join(t + "\n" for t in lines))


def test_ingest_restart_refresh(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, checkpoint = os.path.join(work, "landing"), os.path.join(work, "checkpoint")
    lines = [t for _, _, _, t in edge_lines()]
    _write(landing, "users/2026/03/01/10/00/events-a.jsonl", lines[:8] + ["", '{"uuid": "broken'])
    lake = Lake(spark, os.path.join(work, "lake"))
    q = jobs.start_ingest(spark, landing, lake, checkpoint, DRAIN, refresh_as_of=dt.date(2026, 3, 1))
    q.awaitTermination()
    assert lake.appended().count() == 8
    # a late file for an old minute, picked up after a restart
    _write(landing, "users/2026/03/01/09/59/events-a.jsonl", lines[8:])
    q = jobs.start_ingest(spark, landing, lake, checkpoint, DRAIN, refresh_as_of=dt.date(2026, 3, 1))
    q.awaitTermination()
    # restarting with nothing new appends nothing
    q = jobs.start_ingest(spark, landing, lake, checkpoint, DRAIN, refresh_as_of=dt.date(2026, 3, 1))
    q.awaitTermination()
    log = lake.appended()
    assert log.count() == 15 and log.select("uuid").distinct().count() == 15
    assert lake.quarantine().count() == 1
    reduced = lake.reduced()
    assert reduced.count() == 14
    assert reduced.where("is_current").count() == 6


def test_minute_counts_and_active_users(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    lines = [t for _, _, _, t in edge_lines()]
    _write(landing, "users/2026/03/01/10/00/events-a.jsonl", lines)
    q = jobs.start_minute_counts(spark, landing, os.path.join(work, "minutes"), os.path.join(work, "c1"), trigger=DRAIN)
    q.awaitTermination()
    counts = {r.minute.minute: (r.events, r.deletes) for r in jobs.minute_counts(spark, os.path.join(work, "minutes")).collect()}
    assert sum(e for e, _ in counts.values()) == 14 and sum(d for _, d in counts.values()) == 3
    q = jobs.start_active_users(spark, landing, os.path.join(work, "users"), os.path.join(work, "c2"), trigger=DRAIN)
    q.awaitTermination()
    assert jobs.active_users(spark, os.path.join(work, "users")).first()[0] == 6


def test_dedup_keeps_every_event_without_uuid(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, checkpoint = (os.path.join(work, d) for d in ("landing", "out", "checkpoint"))
    for minute in ("00", "01"):
        _write(landing, f"users/2026/03/01/10/{minute}/events-a.jsonl", ['{"uuid": "u1"}', '{"uuid": null}', '{"object": "users"}', ""])
        jobs.start_dedup_ingest(spark, landing, out, checkpoint, DRAIN).awaitTermination()
    assert sorted(r.uuid or "" for r in spark.read.parquet(out).collect()) == ["", "", "", "", "u1"]

"""Replay of per-minute load requests.

A scheduler asks for one load per minute: a run with a logical date reads the
files of that minute's folder that had landed when it was queued.  Runs
execute one at a time in queue order; a retry or manual run of a loaded minute
loads it again.  A run sees no file -> ``skipped``; a seen line that is neither
blank nor a JSON object -> ``failed`` (nothing appended); otherwise
``loaded`` with every event line appended.

The replay is a join of runs (one row per request, a small table) with the
record of landed files (one row per file), never a loop over runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdlake import schemas
from scdlake.functions.events import folder_minute
from scdlake.operators.joins import broadcast_if_small
from scdlake.sources.landing import FILE_GLOB, FILE_NAME_PATTERN


def run_requests(runs: DataFrame, collection: str = "users") -> DataFrame:
    """Runs with the minute, folder and glob they load."""
    minute = F.date_trunc("minute", F.col("logical_date")).cast("timestamp_ntz")
    folder = F.concat(F.lit(collection + "/"), F.date_format(minute, "yyyy/MM/dd/HH/mm"), F.lit("/"))
    return runs.select(
        "run_id", "logical_date", "run_type", "try_number", "queued_at",
        minute.alias("minute"), folder.alias("folder"), F.concat(folder, F.lit(FILE_GLOB)).alias("glob"),
    )


def described(files: DataFrame) -> DataFrame:
    """Loaded files (``path, landed_at, events, blank, bad``) with their folder,
    its minute and whether their name matches the run glob."""
    return files.select(
        "path", "landed_at", "lines", "events", "blank", "bad",
        F.regexp_extract("path", r"^(.*/)[^/]*$", 1).alias("folder"),
        folder_minute("path").alias("minute"),
        F.regexp_extract("path", r"([^/]*)$", 1).rlike(FILE_NAME_PATTERN).alias("matches_glob"),
    )


def seen_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """(run, file) pairs: files of the run's folder, matching the glob, landed
    no later than the run was queued."""
    r = broadcast_if_small(requests.select("run_id", "folder", "queued_at"))
    f = files.where("matches_glob").select("path", "folder", "landed_at", "events", "bad")
    return f.join(r, (f["folder"] == r["folder"]) & (f["landed_at"] <= r["queued_at"])).select(
        "run_id", "path", "events", "bad"
    )


def run_outcomes(requests: DataFrame, seen: DataFrame) -> DataFrame:
    """Per run: status and rows inserted."""
    per = seen.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("events").alias("events"), F.sum("bad").alias("bad")
    )
    out = requests.join(per, "run_id", "left")
    status = (
        F.when(F.coalesce(F.col("files"), F.lit(0)) == 0, F.lit("skipped"))
        .when(F.col("bad") > 0, F.lit("failed"))
        .otherwise(F.lit("loaded"))
    )
    return out.select(
        "run_id", "glob", "minute", "queued_at", status.alias("status"),
        F.when(status == "loaded", F.col("events")).otherwise(F.lit(0)).cast("bigint").alias("rows_inserted"),
    )


def appended_rows(landed: DataFrame, seen: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The landed event rows (with their ``path``) that every loaded run appends
    (a file loaded by two runs appears twice), with the run id."""
    loaded = outcomes.where(F.col("status") == "loaded").select("run_id")
    pairs = broadcast_if_small(seen.join(broadcast_if_small(loaded), "run_id").select("path", "run_id"))
    return landed.join(pairs, "path").select("run_id", *schemas.LOG_COLUMNS)

"""Jobs that replay the scheduler's per-minute load requests, and the state
kept up to date by those loads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scdlake import schemas
from scdlake.operators import runs as R
from scdlake.operators.flatten import flatten_changes
from scdlake.operators.history import SEQUENCE_COLUMNS, extend_history, link_history, renumber, stored_changes, with_tiebreak
from scdlake.operators.joins import broadcast_if_small
from scdlake.operators.state import current_keys_per_load, latest_versions, merge_state, published_state, status_per_load
from scdlake.plans.inputs import LANDED_LOG_SQL, DEFAULT_AS_OF, existing_log, ingest_runs, landing_lines, loaded_lake
from scdlake.plans.lake import Lake
from scdlake.session import scratch_path, stage

log = logging.getLogger(__name__)


class RunReplay:
    """The runs of a scheduler over a landing zone, resolved in one pass:
    which files each run saw, its outcome, and the rows it appended."""

    def __init__(self, spark: SparkSession, root: str, collection: str = "users"):
        self.lake = loaded_lake(spark, root)
        self.requests = R.run_requests(ingest_runs(spark, root), collection)
        self.files = R.described(self.lake.files())
        self.seen = stage(R.seen_files(self.requests, self.files), "seen")
        self.outcomes = stage(R.run_outcomes(self.requests, self.seen), "outcomes")

    def appended(self) -> DataFrame:
        """Log rows appended by loaded runs, with ``run_id``."""
        return R.appended_rows(self.lake.landed(), self.seen, self.outcomes)

    def loaded_files(self) -> DataFrame:
        """The files that a loaded run saw."""
        loaded = self.outcomes.where("status = 'loaded'").select("run_id")
        return self.files.join(broadcast_if_small(self.seen.join(loaded, "run_id").select("path").distinct()), "path", "left_semi")


def replayed_lake(spark: SparkSession, root: str, replay: RunReplay, name: str) -> Lake:
    """A lake whose log is the existing one and what the runs appended, with a record of the files they loaded."""
    lake = Lake(spark, scratch_path(spark, name), base_log=[existing_log(spark, root)])
    lake.load_rows(replay.appended(), "runs", files=replay.loaded_files())
    return lake


def ingest_minute_run(spark: SparkSession, root: str) -> DataFrame:
    """Replay every run: append each loaded run's rows to the log (created if
    absent; the existing log is kept) and report run id, glob, status and
    rows inserted.  Runs that see no file load nothing and are logged."""
    replay = RunReplay(spark, root)
    replayed_lake(spark, root, replay, "runs")
    skipped = replay.outcomes.where(F.col("status") == "skipped").count()
    if skipped:
        log.warning("%d runs found no file in their minute folder and loaded nothing", skipped)
    return replay.outcomes.select("run_id", "glob", "status", "rows_inserted")


def repair_missed_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed file that no run loaded - it came too late, nobody asked
    for its minute, or its runs failed - into the log that the runs left.

    Files are told apart by the log's record of loaded files, so a second repair
    finds nothing to do.  Returns the rows the repair appended."""
    lake = replayed_lake(spark, root, RunReplay(spark, root), "repair")
    lines = landing_lines(spark, root)
    lake.load(lines, "repair", only_new=True)
    again = lake.load(lines, "second repair", only_new=True)
    if again["rows_inserted"]:
        raise RuntimeError(f"a second repair appended {again['rows_inserted']} rows")
    return lake.appended("repair")


def load_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per minute folder with landed events: landed event lines, rows the runs
    of that minute loaded, and how many runs it had."""
    replay = RunReplay(spark, root)
    landed = replay.files.groupBy("minute").agg(F.sum("events").alias("landed_events")).where(
        F.col("landed_events") > 0
    )
    per_minute = replay.outcomes.groupBy("minute").agg(
        F.sum(F.when(F.col("status") == "loaded", F.col("rows_inserted")).otherwise(0)).alias("loaded_events"),
        F.count(F.lit(1)).alias("runs"),
    )
    out = landed.join(per_minute, "minute", "left")
    return out.select(
        "minute", F.col("landed_events").cast("bigint").alias("landed_events"),
        F.coalesce("loaded_events", F.lit(0)).cast("bigint").alias("loaded_events"),
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
    )


def missed_late_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that no run of their minute could see: no run covers the minute,
    or the file landed after the minute's last run was queued."""
    replay = RunReplay(spark, root)
    last_run = replay.requests.groupBy("minute").agg(F.max("queued_at").alias("last_run_queued_at"))
    files = replay.files.join(last_run, "minute", "left")
    missed = F.col("last_run_queued_at").isNull() | (F.col("landed_at") > F.col("last_run_queued_at"))
    return files.where(missed).select(
        "path", "landed_at", "last_run_queued_at", F.col("events").cast("bigint").alias("event_lines")
    )


def unscheduled_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minute folders holding files that no run ever requested."""
    replay = RunReplay(spark, root)
    per_minute = replay.files.groupBy("minute").agg(
        F.count(F.lit(1)).alias("files"), F.sum("events").cast("bigint").alias("event_lines")
    )
    requested = replay.requests.select("minute").distinct()
    return per_minute.join(requested, "minute", "left_anti")


def run_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Minutes loaded by more than one run (retries, manual runs): how many
    runs loaded the minute, the rows they appended, and the rows appended
    again after the first loaded run - copies the log now holds twice."""
    replay = RunReplay(spark, root)
    loaded = replay.outcomes.where(F.col("status") == "loaded")
    per_minute = loaded.groupBy("minute").agg(
        F.count(F.lit(1)).alias("loaded_runs"),
        F.sum("rows_inserted").cast("bigint").alias("rows_appended"),
        F.min_by("rows_inserted", F.struct("queued_at", "run_id")).cast("bigint").alias("_first"),
    )
    return per_minute.where(F.col("loaded_runs") > 1).select(
        "minute", "loaded_runs", "rows_appended", (F.col("rows_appended") - F.col("_first")).alias("duplicate_rows")
    )


# Document fields kept in the current-state table.
STATE_COLUMNS = ["email", "country", "birthday"]


def current_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The one-row-per-user current state after merging, in run order, the
    user events each run appended into the state built from the existing log.
    A key holds its greatest version; a delete removes it from the table."""
    replay = RunReplay(spark, root)
    state = latest_versions(flatten_changes(existing_log(spark, root)), STATE_COLUMNS)
    batch = flatten_changes(replay.appended().select(*schemas.LOG_COLUMNS))
    state = merge_state(state, batch, STATE_COLUMNS)
    return published_state(state).select("_id", "sort_key_1", "sort_key_2", "email", "country", "birthday")


def incremental_history_merge(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """History kept current by merging loads: start from the history of the
    existing log; for each batch of loaded runs (in queue order), put only the
    users those runs touched in sequence anew and replace their versions;
    renumber surrogate keys at the end.  The result equals a full rebuild over
    the existing log plus every appended row."""
    replay = RunReplay(spark, root)
    loaded = replay.outcomes.where((F.col("status") == "loaded") & (F.col("rows_inserted") > 0))
    # One id per loaded run: bounded by the number of scheduler requests.
    run_ids = [r["run_id"] for r in loaded.orderBy("queued_at", "run_id").select("run_id").collect()]
    log_rows = existing_log(spark, root).withColumn("run_id", F.lit(None).cast("string")).unionByName(replay.appended())
    changes = stored_changes(flatten_changes(log_rows, keep=["run_id"]))
    # Merges move only what puts versions in sequence; the other columns of an event never change and are attached at the end.
    moved = ["_row", "_id", "is_deleted", *SEQUENCE_COLUMNS]
    versions = stage(link_history(changes.where("run_id is null").select(moved)), "versions")
    size = max(1, -(-len(run_ids) // max(1, batches)))
    for i in range(0, len(run_ids), size):
        batch = changes.where(F.col("run_id").isin(run_ids[i:i + size])).select(moved)
        versions = stage(extend_history(versions, batch), "versions")
    return renumber(versions).join(changes.drop(*moved[1:]), "_row").select(*schemas.HISTORY_COLUMNS)


def refresh_on_change(spark: SparkSession, root: str, as_of=None, lake_path: str | None = None) -> DataFrame:
    """Change-driven refresh: after every run that loaded rows, history and
    the reduced table are rebuilt from the whole log so far.

    Returns one row per such run: rows in the log after it, rows of the
    rebuilt history and users with a current version in it.  The figures of
    every run come from one pass (``status_per_load``: a key's state changes
    only at its own loads), not from one rebuild per run; the tables left in
    the lake are the history and reduced table over the whole replayed log.
    """
    replay = RunReplay(spark, root)
    loaded = replay.outcomes.where((F.col("status") == "loaded") & (F.col("rows_inserted") > 0))
    # One row per scheduler request: the runs table is small by nature.
    ranked = loaded.select(
        "run_id", "rows_inserted",
        F.row_number().over(Window.orderBy("queued_at", "run_id")).alias("load"),
    )
    appended = replay.appended().join(broadcast_if_small(ranked.select("run_id", "load")), "run_id")
    base = existing_log(spark, root)
    log_rows = base.withColumn("load", F.lit(0)).unionByName(
        appended.select(*schemas.LOG_COLUMNS, "load")
    )
    changes = stage(with_tiebreak(flatten_changes(log_rows, keep=["load"]), exclude=("load",)), "load-changes")
    current = current_keys_per_load(status_per_load(changes))

    per_load = log_rows.groupBy("load").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("object") == F.lit("users"), 1)).alias("user_rows"),
    )
    upto = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stats = (
        per_load.join(current, "load", "left")
        .withColumn("log_rows", F.sum("rows").over(upto).cast("bigint"))
        .withColumn("history_rows", F.sum("user_rows").over(upto).cast("bigint"))
        .withColumn("current_users", F.coalesce(F.last("current_users", ignorenulls=True).over(upto), F.lit(0)))
    )
    out = ranked.join(stats, "load").select(
        "run_id", "log_rows", "history_rows", F.col("current_users").cast("bigint").alias("current_users")
    )

    lake = Lake(spark, lake_path or scratch_path(spark, "refresh"), base_log=[base])
    lake.load_rows(appended.select(*schemas.LOG_COLUMNS), "runs")
    lake.rebuild(as_of or DEFAULT_AS_OF)
    return out


# ---------------------------------------------------------------------------
# DuckDB SQL of the replay, over the CTEs of ``scdlake.plans.inputs``, used by
# the tests.
# ---------------------------------------------------------------------------

RUN_REPLAY_SQL = r"""
run_requests AS (
    SELECT run_id, queued_at, date_trunc('minute', logical_date) AS minute,
           'users/' || strftime(date_trunc('minute', logical_date), '%Y/%m/%d/%H/%M') || '/' AS folder
    FROM ingest_runs
),
landed_files AS (
    SELECT path, max(landed_at) AS landed_at,
           count(*) FILTER (WHERE kind = 'event') AS events,
           count(*) FILTER (WHERE kind IN ('malformed', 'not_object')) AS bad,
           regexp_extract(path, '^(.*/)[^/]*$', 1) AS folder,
           strptime(regexp_extract(path, '(\d{4}/\d{2}/\d{2}/\d{2}/\d{2})/[^/]+$', 1), '%Y/%m/%d/%H/%M') AS minute,
           regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'events-[^/]*\.jsonl') AS matches_glob
    FROM landed_kinds GROUP BY path
),
seen AS (
    SELECT r.run_id, f.path, f.events, f.bad
    FROM run_requests r JOIN landed_files f
      ON f.folder = r.folder AND f.landed_at <= r.queued_at AND f.matches_glob
),
outcomes AS (
    SELECT r.run_id, r.folder || 'events-*.jsonl' AS "glob", r.minute, r.queued_at,
           CASE WHEN count(s.path) = 0 THEN 'skipped' WHEN sum(s.bad) > 0 THEN 'failed' ELSE 'loaded' END
               AS status,
           CASE WHEN count(s.path) > 0 AND sum(s.bad) = 0 THEN sum(s.events) ELSE 0 END::BIGINT AS rows_inserted
    FROM run_requests r LEFT JOIN seen s USING (run_id)
    GROUP BY r.run_id, r.folder, r.minute, r.queued_at
),
appended AS (
    SELECT l.uuid, l.read_ts, l.source_ts, l.object, l.read_method, l.stream_name, l.sort_keys,
           l.source_metadata, l.payload, l.update_description, l.raw_json, s.run_id
    FROM landed_log l JOIN seen s ON s.path = l.path
    JOIN outcomes o ON o.run_id = s.run_id AND o.status = 'loaded'
),
replayed_log AS (
    SELECT uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys, source_metadata, payload,
           update_description, raw_json FROM cdc_log
    UNION ALL
    SELECT uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys, source_metadata, payload,
           update_description, raw_json FROM appended
)"""

INGEST_MINUTE_RUN_SQL = 'SELECT run_id, "glob", status, rows_inserted FROM outcomes'

LOAD_COMPLETENESS_SQL = """
SELECT f.minute, f.landed_events::BIGINT AS landed_events,
       coalesce(o.loaded_events, 0)::BIGINT AS loaded_events, coalesce(o.runs, 0)::BIGINT AS runs
FROM (SELECT minute, sum(events) AS landed_events FROM landed_files GROUP BY minute HAVING sum(events) > 0) f
LEFT JOIN (SELECT minute, sum(rows_inserted) FILTER (WHERE status = 'loaded') AS loaded_events,
                  count(*) AS runs FROM outcomes GROUP BY minute) o USING (minute)
"""

MISSED_LATE_FILES_SQL = """
SELECT f.path, f.landed_at, r.last_run_queued_at, f.events::BIGINT AS event_lines
FROM landed_files f
LEFT JOIN (SELECT minute, max(queued_at) AS last_run_queued_at FROM run_requests GROUP BY minute) r USING (minute)
WHERE r.last_run_queued_at IS NULL OR f.landed_at > r.last_run_queued_at
"""

UNSCHEDULED_MINUTES_SQL = """
SELECT minute, count(*) AS files, sum(events)::BIGINT AS event_lines FROM landed_files
WHERE minute NOT IN (SELECT minute FROM run_requests)
GROUP BY minute
"""

CURRENT_STATE_UPSERT_SQL = """
SELECT _id, sort_key_1, sort_key_2, email, country, birthday FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY sort_key_1 DESC NULLS FIRST,
                                 sort_key_2 DESC NULLS FIRST, uuid DESC NULLS FIRST) AS r
    FROM user_changes WHERE _id IS NOT NULL
) AS s WHERE r = 1 AND is_deleted IS DISTINCT FROM true
"""

INCREMENTAL_HISTORY_MERGE_SQL = "SELECT * FROM history"


def replay_ctes(then: str = "") -> str:
    """Landed-log CTEs, the replay, and optionally more CTEs over
    ``replayed_log``."""
    out = LANDED_LOG_SQL + "," + RUN_REPLAY_SQL
    return out + ("," + then if then else "")

REFRESH_ON_CHANGE_SQL = """
SELECT r.run_id,
       (SELECT count(*) FROM load_log l WHERE l.load <= r.load)::BIGINT AS log_rows,
       (SELECT count(*) FROM load_log l WHERE l.load <= r.load AND l.object = 'users')::BIGINT AS history_rows,
       coalesce(c.current_users, 0)::BIGINT AS current_users
FROM ranked r
LEFT JOIN (
    SELECT run_id, count(DISTINCT _id) AS current_users FROM (
        SELECT r.run_id, l._id, l.is_deleted,
               lead(l.source_ts) OVER (PARTITION BY r.run_id, l._id
                                       ORDER BY l.sort_key_1 NULLS LAST, l.sort_key_2 NULLS LAST,
                                                l.uuid NULLS LAST, l.source_ts NULLS LAST) AS next_ts
        FROM ranked r JOIN load_log l ON l.load <= r.load AND l.object = 'users'
    ) AS v
    WHERE is_deleted = false AND next_ts IS NULL
    GROUP BY run_id
) AS c USING (run_id)
"""


def refresh_ctes() -> str:
    """Replay CTEs plus ``ranked`` (loaded runs in order) and ``load_log``
    (every log row with its load index and typed user fields)."""
    return replay_ctes() + r""",
ranked AS (
    SELECT run_id, row_number() OVER (ORDER BY queued_at, run_id) AS load
    FROM outcomes WHERE status = 'loaded' AND rows_inserted > 0
),
load_log AS (
    SELECT object, json_extract_string(payload, '$._id') AS _id,
           try_cast(json_extract_string(source_metadata, '$.is_deleted') AS BOOLEAN) AS is_deleted,
           try_cast(json_extract_string(sort_keys, '$[0]') AS BIGINT) AS sort_key_1,
           try_cast(json_extract_string(sort_keys, '$[1]') AS BIGINT) AS sort_key_2,
           uuid, source_ts, 0 AS load
    FROM cdc_log
    UNION ALL
    SELECT a.object, json_extract_string(a.payload, '$._id'),
           try_cast(json_extract_string(a.source_metadata, '$.is_deleted') AS BOOLEAN),
           try_cast(json_extract_string(a.sort_keys, '$[0]') AS BIGINT),
           try_cast(json_extract_string(a.sort_keys, '$[1]') AS BIGINT),
           a.uuid, a.source_ts, r.load
    FROM appended a JOIN ranked r USING (run_id)
)"""

RUN_RETRY_DUPLICATES_SQL = """
SELECT minute, count(*) AS loaded_runs, sum(rows_inserted)::BIGINT AS rows_appended,
       (sum(rows_inserted) - arg_min(rows_inserted, (queued_at, run_id)))::BIGINT AS duplicate_rows
FROM outcomes WHERE status = 'loaded'
GROUP BY minute HAVING count(*) > 1
"""

REPAIR_MISSED_LOADS_SQL = """
SELECT uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys, source_metadata, payload, update_description, raw_json
FROM landed_log WHERE path NOT IN (SELECT path FROM seen JOIN outcomes USING (run_id) WHERE status = 'loaded')
"""

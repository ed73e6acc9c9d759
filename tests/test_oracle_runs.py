"""Run replay and state jobs against DuckDB SQL (sf0.01)."""

import pytest

from scdlake.plans import inputs, runs as R
from tests.oracle import assert_matches

CASES = [
    ("ingest_minute_run", R.ingest_minute_run, R.replay_ctes(), R.INGEST_MINUTE_RUN_SQL),
    ("load_completeness", R.load_completeness, R.replay_ctes(), R.LOAD_COMPLETENESS_SQL),
    ("missed_late_files", R.missed_late_files, R.replay_ctes(), R.MISSED_LATE_FILES_SQL),
    ("unscheduled_minutes", R.unscheduled_minutes, R.replay_ctes(), R.UNSCHEDULED_MINUTES_SQL),
    ("run_retry_duplicates", R.run_retry_duplicates, R.replay_ctes(), R.RUN_RETRY_DUPLICATES_SQL),
    ("repair_missed_loads", R.repair_missed_loads, R.replay_ctes(), R.REPAIR_MISSED_LOADS_SQL),
    ("current_state_upsert", R.current_state_upsert, R.replay_ctes(inputs.changes_sql("replayed_log")),
     R.CURRENT_STATE_UPSERT_SQL),
    ("incremental_history_merge", R.incremental_history_merge,
     R.replay_ctes(inputs.history_sql("replayed_log")), R.INCREMENTAL_HISTORY_MERGE_SQL),
]


@pytest.mark.parametrize("name,job,ctes,body", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, medium_root, name, job, ctes, body):
    assert_matches(job(spark, medium_root), inputs.sql_with(ctes, body), medium_root)


def test_refresh_on_change_matches_a_rebuild_per_run(spark, medium_root):
    sql = inputs.sql_with(R.refresh_ctes(), R.REFRESH_ON_CHANGE_SQL)
    assert_matches(R.refresh_on_change(spark, medium_root), sql, medium_root)

"""Core jobs against DuckDB SQL over the same tables (sf0.01)."""

import pytest

from scdlake.plans import inputs, layers, reporting
from tests.oracle import assert_matches

LANDED = inputs.LANDED_LOG_SQL
REDUCED = inputs.reduced_ctes()
HISTORY = inputs.history_ctes()

CASES = [
    ("partition_scan", layers.partition_scan, None, layers.PARTITION_SCAN_SQL),
    ("bronze_ingest_all", layers.bronze_ingest_all, LANDED, layers.BRONZE_INGEST_ALL_SQL),
    ("catch_up_range", layers.catch_up_range, LANDED, layers.CATCH_UP_RANGE_SQL),
    ("quarantine_bad_lines", layers.quarantine_bad_lines, LANDED, layers.QUARANTINE_BAD_LINES_SQL),
    ("file_line_counts", layers.file_line_counts, LANDED, layers.FILE_LINE_COUNTS_SQL),
    ("events_per_minute", layers.events_per_minute, LANDED, layers.EVENTS_PER_MINUTE_SQL),
    ("payload_flatten", layers.payload_flatten, inputs.changes_sql("cdc_log"), layers.PAYLOAD_FLATTEN_SQL),
    ("scd2_history", layers.scd2_history, HISTORY, layers.SCD2_HISTORY_SQL),
    ("pii_free_users", layers.pii_free_users, REDUCED, layers.PII_FREE_USERS_SQL),
    ("active_user_count", reporting.active_user_count, REDUCED, reporting.ACTIVE_USER_COUNT_SQL),
    ("domain_share", reporting.domain_share, REDUCED, reporting.DOMAIN_SHARE_SQL),
    ("top_countries", reporting.top_countries, REDUCED, reporting.TOP_COUNTRIES_SQL),
    ("activity_spans", reporting.activity_spans, REDUCED, reporting.ACTIVITY_SPANS_SQL),
    ("average_event_span", reporting.average_event_span, REDUCED, reporting.AVERAGE_EVENT_SPAN_SQL),
    ("adhoc_sql_on_gold", reporting.adhoc_sql_on_gold, REDUCED, reporting.ADHOC_SQL_ON_GOLD_SQL),
]


@pytest.mark.parametrize("name,job,ctes,body", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, medium_root, name, job, ctes, body):
    sql = inputs.sql_with(ctes, body) if ctes else body
    assert_matches(job(spark, medium_root), sql, medium_root)

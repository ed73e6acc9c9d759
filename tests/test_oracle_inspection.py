"""History inspection and data-quality jobs against DuckDB SQL (sf0.01)."""

import pytest

from scdlake.plans import inputs, inspection as I
from tests.oracle import assert_matches

LOG = inputs.log_ctes()
HISTORY = inputs.history_ctes()
REDUCED = inputs.reduced_ctes()

CASES = [
    ("current_users", I.current_users, HISTORY, I.CURRENT_USERS_SQL),
    ("users_as_of", I.users_as_of, HISTORY, I.USERS_AS_OF_SQL),
    ("multiple_current_keys", I.multiple_current_keys, HISTORY, I.MULTIPLE_CURRENT_KEYS_SQL),
    ("inverted_intervals", I.inverted_intervals, HISTORY, I.INVERTED_INTERVALS_SQL),
    ("delete_without_insert", I.delete_without_insert, HISTORY, I.DELETE_WITHOUT_INSERT_SQL),
    ("reinserted_users", I.reinserted_users, HISTORY, I.REINSERTED_USERS_SQL),
    ("versions_per_user_histogram", I.versions_per_user_histogram, HISTORY, I.VERSIONS_PER_USER_HISTOGRAM_SQL),
    ("change_type_counts_per_hour", I.change_type_counts_per_hour, HISTORY, I.CHANGE_TYPE_COUNTS_PER_HOUR_SQL),
    ("active_users_over_time", I.active_users_over_time, HISTORY, I.ACTIVE_USERS_OVER_TIME_SQL),
    ("history_compaction", I.history_compaction, REDUCED, I.HISTORY_COMPACTION_SQL),
    ("late_event_corrections", I.late_event_corrections, I.late_corrections_ctes(), I.LATE_EVENT_CORRECTIONS_SQL),
    ("event_validation_report", I.event_validation_report, LOG, I.EVENT_VALIDATION_REPORT_SQL),
    ("bronze_uuid_duplicates", I.bronze_uuid_duplicates, LOG, I.BRONZE_UUID_DUPLICATES_SQL),
    ("dedup_redelivered_events", I.dedup_redelivered_events, LOG, I.DEDUP_REDELIVERED_EVENTS_SQL),
    ("schema_profile", I.schema_profile, LOG, I.SCHEMA_PROFILE_SQL),
    ("field_change_frequency", I.field_change_frequency, LOG, I.FIELD_CHANGE_FREQUENCY_SQL),
    ("collection_split", I.collection_split, LOG, I.COLLECTION_SPLIT_SQL),
    ("late_arrivals", I.late_arrivals, inputs.LANDED_LOG_SQL, I.LATE_ARRIVALS_SQL),
    ("domain_case_variants", I.domain_case_variants, REDUCED, I.DOMAIN_CASE_VARIANTS_SQL),
    ("small_group_risk", I.small_group_risk, REDUCED, I.SMALL_GROUP_RISK_SQL),
    ("ingestion_lag_hourly", I.ingestion_lag_hourly, LOG, I.INGESTION_LAG_HOURLY_SQL),
]


@pytest.mark.parametrize("name,job,ctes,body", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, medium_root, name, job, ctes, body):
    assert_matches(job(spark, medium_root), inputs.sql_with(ctes, body), medium_root)

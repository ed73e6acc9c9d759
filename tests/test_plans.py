"""Physical plans: no Python in the hot path, no single-partition step over
event-sized data, filters and column pruning reach the scan."""

import pytest

from scdlake.plans import inspection, layers, reporting, runs

JOBS = [
    layers.scd2_history, layers.pii_free_users, layers.bronze_ingest_all, reporting.top_domain_transitions,
    reporting.changed_domain_users, inspection.history_compaction, inspection.reinserted_users,
    inspection.event_validation_report, inspection.schema_profile, runs.ingest_minute_run,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, small_root, job):
    plan = plan_of(job(spark, small_root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_history_has_no_single_partition_exchange(spark, small_root):
    assert "SinglePartition" not in plan_of(layers.scd2_history(spark, small_root))
    assert "SinglePartition" not in plan_of(reporting.top_domain_transitions(spark, small_root))


def test_partition_scan_prunes_columns_and_pushes_the_folder(spark, small_root):
    plan = plan_of(layers.partition_scan(spark, small_root))
    assert "StringStartsWith(path,users/2026/02/05/16/38/)" in plan
    assert "ReadSchema: struct<path:string,line_no:int,line:string>" in plan

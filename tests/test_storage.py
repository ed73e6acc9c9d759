"""How rows are dealt and stored: results stay the same, large rows are not sorted or moved needlessly."""

import datetime as dt

from scdlake import schemas
from scdlake.operators.envelope import lines_to_log
from scdlake.operators.quality import drop_redeliveries
from scdlake.session import use_utc
from scdlake.sources.tables import spread
from scdlake.streaming.sources import deal_lines, table_stream


def test_rows_are_dealt_to_folders_without_a_sort(spark):
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    use_utc(spark)
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 4  # a load has four kinds of lines


def test_streamed_lines_are_dealt_over_all_cores(spark, tmp_path):
    landed = dt.datetime(2026, 3, 1)
    lines = spark.createDataFrame([(f"users/{i % 3}", i, landed, "{}") for i in range(200)], schemas.LINES)
    lines.coalesce(1).write.parquet(f"{tmp_path}/lines")
    seen = []
    query = table_stream(spark, f"{tmp_path}/lines").writeStream.foreachBatch(
        lambda batch, _: seen.append((batch.count(), batch.rdd.getNumPartitions()))).option(
        "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert seen == [(200, spark.sparkContext.defaultParallelism)]


def test_dealt_lines_are_parsed_after_the_shuffle(spark, tmp_path):
    spark.createDataFrame([("users/1", 1, None, "{}"), ("users/1", 2, None, "")], schemas.LINES).write.parquet(f"{tmp_path}/lines")
    log = lines_to_log(deal_lines(spark.read.parquet(f"{tmp_path}/lines"), 8))
    plan = log._jdf.queryExecution().optimizedPlan().toString()  # later steps stand first
    assert "from_json" not in plan[plan.index("Repartition"):]
    assert log.count() == 1


def test_only_repeated_ids_lose_rows(spark):
    """Ids and payloads are made up for the test."""
    at = [dt.datetime(2026, 3, 1, h) for h in range(3)]
    rows = [("a", at[2], "late"), ("a", at[1], "early"), ("a", None, "unread"), ("b", None, "alone"), (None, at[0], "x"), (None, at[0], "x")]
    log = spark.createDataFrame([(u, t, None, "users", None, None, None, None, p, None, None) for u, t, p in rows], schemas.LOG)
    kept = sorted((r.uuid or "", r.payload) for r in drop_redeliveries(log).collect())
    assert kept == [("", "x"), ("", "x"), ("a", "early"), ("b", "alone")]


def test_scans_of_enough_files_are_not_shuffled(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for files, shuffled in ((1, True), (cores, False)):
        spark.range(1000).repartition(files).write.parquet(f"{tmp_path}/{files}-files")
        plan = spread(spark.read.parquet(f"{tmp_path}/{files}-files"))._jdf.queryExecution().optimizedPlan().toString()
        assert ("Repartition" in plan) == shuffled

"""Streaming jobs: ingestion, refresh, minute counts, active users, dedup.

Every job writes below one output folder and keeps its progress in a
checkpoint folder; starting it again with the same folders resumes where it
stopped.  ``trigger`` is passed to ``DataStreamWriter.trigger`` - for example
``{"processingTime": "1 minute"}`` in production or ``{"availableNow": True}``
to drain what has landed and stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scdlake.operators.envelope import lines_to_log
from scdlake.operators.flatten import flatten_changes
from scdlake.operators.state import latest_versions
from scdlake.plans.lake import Lake
from scdlake.session import use_utc
from scdlake.sources import tables
from scdlake.streaming.sources import line_stream

DEFAULT_TRIGGER = {"processingTime": "1 minute"}


def landed_lines(spark: SparkSession, landing: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    """A stream of landed lines: of the files below a landing folder, or one made already."""
    return line_stream(spark, landing, max_files_per_trigger=max_files_per_trigger) if isinstance(landing, str) else landing


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    use_utc(df.sparkSession)
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def start_ingest(spark: SparkSession, landing: str | DataFrame, lake: Lake, checkpoint: str,
                 trigger: dict | None = None, refresh_as_of: dt.date | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every landed event line to the lake's log, one folder per
    micro-batch; quarantine bad lines.  With ``refresh_as_of``, history and
    the reduced table are rebuilt after every batch that appended rows.

    The lake's record of loaded files is shared with batch loads, so a file
    that one of them has loaded is not loaded again.
    """
    lines = landed_lines(spark, landing, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_id = f"stream-{batch_id:010d}"
        m = lake.load(batch, load_id, only_new=True)
        if refresh_as_of is not None and m["rows_inserted"] > 0:
            lake.rebuild(refresh_as_of)

    return _start(lines, handle, checkpoint, trigger, "scdlake_ingest")


def start_dedup_ingest(spark: SparkSession, landing: str | DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest event lines, dropping every event whose uuid was seen before
    (in an earlier or the same batch).  Seen uuids live in the checkpointed
    state store, so a restart never admits them again.  An event without uuid
    cannot be told to be a repetition and is kept, under an id of its own."""
    rows = lines_to_log(landed_lines(spark, landing, max_files_per_trigger))
    unique = rows.withColumn("_event", F.coalesce("uuid", F.uuid())).dropDuplicates(["_event"]).drop("_event")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.replace(batch, f"{out}/batch={batch_id:010d}", "dedup")

    return _start(unique, handle, checkpoint, trigger, "scdlake_dedup")


def start_minute_counts(spark: SparkSession, landing: str | DataFrame, out: str, checkpoint: str,
                        collection: str = "users", trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of events and deletes per source minute.  Without a
    watermark every minute stays open, so a late event updates its minute
    again; each batch writes the new totals of the minutes it touched."""
    rows = flatten_changes(
        lines_to_log(landed_lines(spark, landing, max_files_per_trigger)), collection
    ).where(F.col("source_ts").isNotNull())
    counts = rows.groupBy(F.date_trunc("minute", "source_ts").cast("timestamp_ntz").alias("minute")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("is_deleted"), 1)).alias("deletes")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.replace(batch.withColumn("batch_id", F.lit(batch_id)), f"{out}/batch={batch_id:010d}", "minutes")

    use_utc(spark)
    return (
        counts.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).queryName("scdlake_minute_counts")
        .trigger(**(trigger or DEFAULT_TRIGGER)).start()
    )


def minute_counts(spark: SparkSession, out: str, base: DataFrame | None = None) -> DataFrame:
    """Totals per minute: the latest streamed total of each minute, plus the
    counts of an initial log ``base`` (typed change rows) when given."""
    updates = spark.read.parquet(out)
    latest = updates.groupBy("minute").agg(
        F.max_by(F.struct("events", "deletes"), F.col("batch_id")).alias("t")
    ).select("minute", F.col("t.events").alias("events"), F.col("t.deletes").alias("deletes"))
    if base is None:
        return latest
    b = base.where(F.col("source_ts").isNotNull()).groupBy(
        F.date_trunc("minute", "source_ts").cast("timestamp_ntz").alias("minute")
    ).agg(F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("is_deleted"), 1)).alias("deletes"))
    both = latest.unionByName(b)
    return both.groupBy("minute").agg(
        F.sum("events").cast("bigint").alias("events"), F.sum("deletes").cast("bigint").alias("deletes")
    )


# Fields each user's state entry keeps.
STATE_FIELDS: list[str] = []


def start_active_users(spark: SparkSession, landing: str | DataFrame, out: str, checkpoint: str,
                       collection: str = "users", trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep, per user, the greatest version seen so far (one state entry per
    user in the checkpointed state store); each batch writes the new state of
    the users it touched."""
    rows = flatten_changes(
        lines_to_log(landed_lines(spark, landing, max_files_per_trigger)), collection
    )
    state = latest_versions(rows, STATE_FIELDS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.replace(batch, f"{out}/batch={batch_id:010d}", "user_state")

    use_utc(spark)
    return (
        state.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).queryName("scdlake_active_users")
        .trigger(**(trigger or DEFAULT_TRIGGER)).start()
    )


def active_users(spark: SparkSession, out: str, base: DataFrame | None = None) -> DataFrame:
    """Number of users whose greatest version is not a delete, from the
    streamed state (and the typed change rows of an initial log ``base``)."""
    states = spark.read.parquet(out).drop("batch")
    if base is not None:
        states = states.unionByName(latest_versions(base, STATE_FIELDS))
    final = latest_versions(states, STATE_FIELDS)
    return final.agg(F.count(F.when(F.col("is_deleted") == F.lit(False), 1)).alias("active_users"))

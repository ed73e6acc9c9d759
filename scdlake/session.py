"""Session settings the library relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Session settings every job needs:
# - UTC: event times carry a ``Z`` or a numeric offset and are stored as UTC
#   wall time without zone; parsing through the session time zone is only
#   correct when that zone is UTC.
# - JSON expression pruning off: each JSON column is parsed once into a struct
#   whose fields are all used; the pruning rule would turn that into one full
#   parse of the text per extracted field.
# - several output files open at once: a write that deals its rows to a few
#   folders would otherwise sort whole rows by folder first and spill them.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_SETTINGS`` to the session (UTC time zone, one JSON
    parse per column, no sort before rows are written to several folders)."""
    for k, v in SESSION_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reliable checkpoints and scratch tables go below it, so they survive the
    loss of an executor.  The folder comes from the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  Only a
    local-mode session without one - a single machine, where every task sees
    the same disk - gets a fresh temporary folder; on a cluster the setting
    is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "all executors before running history or streaming jobs"
            )
        configured = tempfile.mkdtemp(prefix="scdlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one job's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/scdlake-{name}-{uuid.uuid4().hex[:12]}"


def pin(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared
    checkpoint folder, computing it once.

    Writing a checkpoint runs the plan again unless its rows are kept, so the
    rows are persisted (memory, spilling to disk) for the duration of the
    checkpoint and released afterwards; the returned frame reads the
    checkpoint files, which survive the loss of an executor.  Partitioning
    and ordering of ``df`` are kept.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def stage(df, name: str = "stage"):
    """Write ``df`` to a table below the checkpoint folder and read it from there.

    What was computed is then computed once, later steps read only the columns
    they need, and nothing is lost with an executor.  Partitioning and order are
    not kept.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

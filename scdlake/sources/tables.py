"""Tables on Parquet: read, spread over the cores, write.

Every write reports the rows it wrote through an ``Observation`` collected
during the write itself, so counting costs no second pass.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet`` (or folder ``<root>/<name>``)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


# Input for each core below which a scan is spread: its splits cannot keep the
# cores busy, and shuffling so little is cheap.
SPREAD_BYTES = 64 << 20


def spread(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Spread a scan over all cores when it has fewer files than these and less than ``SPREAD_BYTES`` for each.

    A small table has few row groups, each read by one task, and every narrow
    step after the scan (JSON parsing above all) would run there.  Scans of more
    or larger files have splits enough and are returned unchanged, so their rows
    are not shuffled.  Rows are dealt by their hash, because dealing them in turn
    would sort them first; the columns ``by`` are enough where they tell rows apart, and others can then be left unread.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    few = size < cores * SPREAD_BYTES and len(df.inputFiles()) < cores
    return df.repartition(cores, *(by or df.columns)) if few else df


def input_state(spark: SparkSession, root: str, names: list[str]) -> str:
    """A digest of the files of some tables: their names, sizes and times. It changes when a table does."""
    jvm, found = spark.sparkContext._jvm, []
    for name in names:
        for file in sorted(read_table(spark, root, name).inputFiles()):
            path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
            status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
            found.append((file, status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(found).encode()).hexdigest()[:16]


def replace(df: DataFrame, path: str, label: str = "replace", sort_by: list[str] | None = None) -> dict:
    """Write ``df`` as the table at ``path``; returns ``{"rows_written": n}``.

    Never pass a ``df`` that reads ``path`` itself: the old files are gone
    before the new ones are complete.  With ``sort_by``, files are sorted and do
    not overlap in these columns.  Rows are counted after they have been dealt to
    the files, because dealing them by range reads the input twice.
    """
    if sort_by:
        df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    obs = Observation(label)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return {"rows_written": int(obs.get.get("rows", 0))}

"""Streaming reads of the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdlake.schemas import LINES
from scdlake.sources.landing import FILE_GLOB, lines_of_files


def landing_glob(root: str, collection: str = "users") -> str:
    """Glob of every minute folder below ``root``."""
    return f"{root.rstrip('/')}/{collection}/*/*/*/*/*/"


def file_stream(spark: SparkSession, root: str, collection: str = "users",
                max_files_per_trigger: int | None = None, max_file_age: str = "3650d") -> DataFrame:
    """Whole landed files as a stream: ``full_path, mtime, value``.

    File names repeat across folders, so files are tracked by full path
    (``fileNameOnly`` stays off).  ``maxFileAge`` is raised because files can
    land hours after their minute with old modification times.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("pathGlobFilter", FILE_GLOB)
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = reader.load(landing_glob(root, collection))
    return files.select(
        F.col("_metadata.file_path").alias("full_path"),
        F.col("_metadata.file_modification_time").alias("mtime"),
        "value",
    )


def line_stream(spark: SparkSession, root: str, **options) -> DataFrame:
    """Landed lines as a stream: ``path, line_no, landed_at, line``."""
    return lines_of_files(file_stream(spark, root, **options), root)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same from a lines table that grows by files: all lines of a landed
    file must be in one of the table's files, as ``repartition("path")`` leaves them.

    A micro-batch has few of these files, so its lines are dealt over all cores
    before they are parsed.
    """
    reader = spark.readStream.schema(LINES)
    lines = (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(path)
    return deal_lines(lines, spark.sparkContext.defaultParallelism)


def deal_lines(lines: DataFrame, tasks: int) -> DataFrame:
    """Deal lines over ``tasks`` tasks, which also run every later filter.

    Spark moves a filter that parses lines before the shuffle, to the few tasks
    of the scan, but not past a filter on a drawn number; this one keeps all rows.
    """
    return lines.repartition(tasks, "path", "line_no").withColumn("_draw", F.rand()).where("_draw >= 0").drop("_draw")

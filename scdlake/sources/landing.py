"""The landing zone: files of change events under minute folders.

``<root>/<collection>/YYYY/MM/DD/HH/mm/events-<stamp>.jsonl``.  File names
repeat across folders, so a file is identified by its whole path.  Two forms
give the same frame of lines - ``path, line_no, landed_at, line``:

* a lines table (one row per physical line, as a landing inventory keeps it);
* the files themselves, read whole and split on line breaks so that every
  line keeps its exact position for the quarantine.

Folders are not ``key=value`` partitions, so Catalyst cannot prune them;
scans name the folders instead (one folder, or one brace glob for a range).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from scdlake import schemas
from scdlake.functions.events import folder_minute, minute_folder

FILE_GLOB = "events-*.jsonl"
FILE_NAME_PATTERN = r"^events-[^/]*\.jsonl$"


def file_name(path: str = "path"):
    return F.regexp_extract(F.col(path), r"([^/]*)$", 1)


def in_minute_folder(lines: DataFrame, logical_date: dt.datetime, collection: str = "users") -> DataFrame:
    """Lines of files directly in the minute folder of ``logical_date`` whose
    name matches ``events-*.jsonl`` (no subfolders).  The folder prefix is a
    ``StartsWith`` filter, which reaches the Parquet scan of a lines table."""
    folder = minute_folder(logical_date, collection)
    rest = F.substring(F.col("path"), F.lit(len(folder) + 1), F.length("path"))
    return lines.where(
        F.col("path").startswith(folder) & ~rest.contains("/") & rest.rlike(FILE_NAME_PATTERN)
    )


def in_minute_range(lines: DataFrame, start: dt.datetime, end: dt.datetime, collection: str = "users") -> DataFrame:
    """Lines of every file whose folder minute ``m`` satisfies ``start <= m < end``;
    minutes without a folder contribute nothing.  Folder names sort by time, so
    a plain range of paths narrows the Parquet scan of a lines table."""
    m = folder_minute("path")
    after = end + dt.timedelta(minutes=1)
    return lines.where(
        (F.col("path") >= minute_folder(start, collection)) & (F.col("path") < minute_folder(after, collection))
        & (m >= F.lit(start).cast("timestamp_ntz")) & (m < F.lit(end).cast("timestamp_ntz"))
    )


def minute_glob(root: str, logical_date: dt.datetime, collection: str = "users") -> str:
    """The file glob of one minute folder below ``root``."""
    return f"{root.rstrip('/')}/{minute_folder(logical_date, collection)}{FILE_GLOB}"


def range_glob(root: str, start: dt.datetime, end: dt.datetime, collection: str = "users") -> str:
    """One brace glob for every minute folder in ``[start, end)``.

    A single glob tolerates minutes without a folder, where a list of paths
    would fail the whole read on the first missing one.  Whole hours are
    collapsed into ``HH/*``.
    """
    start = start.replace(second=0, microsecond=0)
    if end <= start:
        raise ValueError("empty range")
    parts, t = [], start
    while t < end:
        hour_end = t.replace(minute=0) + dt.timedelta(hours=1)
        if t.minute == 0 and hour_end <= end:
            parts.append(f"{t:%Y/%m/%d/%H}/*")
            t = hour_end
        else:
            parts.append(f"{t:%Y/%m/%d/%H/%M}")
            t += dt.timedelta(minutes=1)
    return f"{root.rstrip('/')}/{collection}/{{{','.join(parts)}}}/{FILE_GLOB}"


def read_files(spark: SparkSession, glob: str, root: str | None = None) -> DataFrame:
    """Lines of the files matching ``glob``: ``path, line_no, landed_at, line``.

    Each file is read whole and split on ``\\n``; a final empty piece after a
    trailing line break is not a line.  ``landed_at`` is the file's
    modification time; ``path`` is relative to ``root`` when given.  A glob
    that matches nothing gives an empty frame; any other error is raised.
    """
    try:
        files = (
            spark.read.text(glob, wholetext=True)
            .select(F.col("_metadata.file_path").alias("full_path"),
                    F.col("_metadata.file_modification_time").alias("mtime"), "value")
        )
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schemas.LINES)
        raise
    return lines_of_files(files, root)


def lines_of_files(files: DataFrame, root: str | None = None) -> DataFrame:
    """Split whole-file rows (``full_path, mtime, value``) into lines."""
    pieces = files.select(
        "full_path", "mtime",
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
        F.size(F.split(F.col("value"), "\n")).alias("n"),
    )
    pieces = pieces.where(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == "")))
    path = F.col("full_path")
    if root:
        prefix = root.rstrip("/") + "/"
        rel = F.regexp_replace(path, r"^file:", "")
        rel = F.when(rel.startswith(prefix), F.substring(rel, len(prefix) + 1, 1 << 20)).otherwise(path)
        path = rel
    return pieces.select(
        path.alias("path"),
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("mtime").cast("timestamp_ntz").alias("landed_at"),
        F.col("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of files of any size, each file read by many tasks: ``path, block, line_no, landed_at, line``.

    Only a line feed ends a line.  A task knows where its ``block`` of the file
    begins, but not how many lines come before it, so ``line_no`` rises within a
    block without being the position in the file.  ``Lake.load`` counts the
    lines of each block and works the positions out.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"), F.col("value").alias("line"))

"""Stored texts that stay where they are, while narrow tables of what to look for in them come to their tasks.

Joining such a table with the texts would shuffle every whole text. Here a text
is stored once with a number for its row, whose upper bits name the shard: the
partition that wrote it. The narrow table is stored by shard too, and a task
that streams texts reads the rows of the shard that it is in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from scdlake.llm.words import slices, use_small_batches
from scdlake.session import scratch_path, stage

#: Bits of a row's number that count rows within its shard.
ROW_BITS = 33


def store_rows(df: DataFrame) -> DataFrame:
    """``df`` with a lasting number for each row, ``row``, stored in the shared folder."""
    return stage(df.withColumn("row", F.monotonically_increasing_id()), "texts")


def shard() -> Column:
    """The shard of a ``row``."""
    return F.shiftright("row", ROW_BITS).alias("shard")


def open_folder(path: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of a folder that Spark names by a URI or a plain path."""
    return pa.fs.FileSystem.from_uri("file://" + path.removeprefix("file:") if path.startswith(("/", "file:/")) and "://" not in path else path)


def stream_with(
    stored: DataFrame, side: DataFrame, text: str, begin: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str,
) -> DataFrame:
    """Stream the ``stored`` rows past the rows of ``side`` with the same ``shard``.

    ``begin`` gets the side rows of a shard, none if it has none, and returns
    what turns a piece of the stored rows into rows of ``schema``. Workers read
    the side rows by pyarrow, so it must be able to open the shared folder.
    """
    use_small_batches(stored)
    path = scratch_path(stored.sparkSession, "shards")
    side.repartition("shard").write.partitionBy("shard").parquet(path)
    fields = to_arrow_schema(side.drop("shard").schema)

    def read(number: int) -> pa.Table:
        files, root = open_folder(path)
        whole, part = files.get_file_info([root, f"{root}/shard={number}"])
        if whole.type == pa.fs.FileType.NotFound:
            raise FileNotFoundError(f"{path} cannot be reached from this executor")
        if part.type == pa.fs.FileType.NotFound:
            return fields.empty_table()
        return pa.parquet.read_table(part.path, filesystem=files, partitioning=None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, work = None, None
        for batch in batches:
            numbers = np.asarray(batch.column("row")) >> ROW_BITS
            edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                if numbers[first] != current:
                    current = numbers[first]
                    work = begin(read(current))
                piece = batch.slice(first, last - first)
                for a, b in slices(piece.column(text)):
                    yield work(piece.slice(a, b - a))

    return stored.mapInArrow(run, schema)

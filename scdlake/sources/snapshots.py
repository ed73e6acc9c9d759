"""Tables that change together.

Every change writes its data to new folders and then publishes a version: a
small file that names the folders of every table. A reader takes the latest
version, so it sees all tables as one finished change left them. A change that
stops halfway has published nothing and needs no repair; older versions stay
readable. Data files are never changed once written.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Version:
    """``tables`` maps each table to its parts (a load, or the whole table) and
    each part to the folders or files that hold it; ``facts`` are figures of the
    change that made the version, such as the rows it wrote."""

    number: int = 0
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    facts: dict = field(default_factory=dict)

    def paths(self, table: str) -> list[str]:
        return [path for part in self.tables.get(table, {}).values() for path in part]


class Snapshots:
    """The versions of the tables below one folder of a shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._folder = self._path(f"{self.root}/versions")
        self._fs = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def numbers(self) -> list[int]:
        """Numbers of all published versions, ascending."""
        if not self._fs.exists(self._folder):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(self._folder))
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[0] != ".")

    def version(self, number: int | None = None) -> Version:
        """A published version, by default the latest; an empty one when there is none."""
        if number is None:
            number = max(self.numbers(), default=0)
        if not number:
            return Version()
        stream = self._fs.open(self._path(f"{self.root}/versions/{number:012d}.json"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(number, **json.loads(text))

    def new_folder(self, table: str) -> str:
        """A folder that no version names yet."""
        return f"{self.root}/data/{table}-{uuid.uuid4().hex[:12]}"

    def has(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def publish(self, before: Version, changed: dict[str, dict[str, list[str]]], facts: dict) -> Version:
        """Make a version of ``before`` with some tables replaced, visible to all readers at once.

        Raises an error when another change has been published since ``before``.
        """
        after = Version(before.number + 1, {**before.tables, **changed}, facts)
        final = self._path(f"{self.root}/versions/{after.number:012d}.json")
        draft = self._path(f"{self.root}/versions/.{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps({"tables": after.tables, "facts": facts}).encode()))
        finally:
            stream.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            self._fs.delete(draft, False)
            raise RuntimeError(f"{self.root} was changed by another job; start again from its latest version")
        return after

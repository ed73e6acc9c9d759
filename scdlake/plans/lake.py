"""The layers of one event feed, stored below one folder.

=====================  ==========================================================
``log``                event rows, one part for each load
``quarantine``         lines that are neither blank nor an event, with their place
``files``              record of the landed files that were loaded, with line counts
``blocks``             lines before each block of a file that was read in parts
``users``              the type-2 history, sorted by key
``users_without_pii``  the reduced table, in the same order
=====================  ==========================================================

A change of any of them becomes visible as a whole (``sources.snapshots``). A load
that is repeated after a failure replaces its own part, so no row is appended
twice. Batch loads and streams share the record of loaded files.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scdlake import schemas
from scdlake.operators.envelope import KIND_BLANK, KIND_EVENT, KIND_MALFORMED, KIND_NOT_OBJECT, classify_lines, log_columns
from scdlake.operators.flatten import flatten_changes
from scdlake.operators.history import INTERNAL_COLUMNS, extend_history, link_history, stored_changes
from scdlake.operators.joins import broadcast_if_small
from scdlake.operators.privacy import reduce_pii
from scdlake.operators.state import version_rank
from scdlake.session import stage
from scdlake.sources import tables
from scdlake.sources.snapshots import Snapshots, Version

log_msg = logging.getLogger(__name__)

#: Where a landed line stood, and its text if it is not an event.
PLACE = T.StructType([T.StructField("path", T.StringType()), T.StructField("block", T.LongType()), T.StructField("line_no", T.LongType()),
                      T.StructField("landed_at", T.TimestampNTZType()), T.StructField("line", T.StringType())])
KIND = T.StructField("kind", T.StringType())
FILES = T.StructType([PLACE["path"], PLACE["landed_at"], *[T.StructField(c, T.LongType()) for c in ("lines", "events", "blank", "bad")]])
LANDED = T.StructType([*PLACE, *schemas.LOG])
BLOCKS = T.StructType([T.StructField("place", T.StructType([PLACE["path"], PLACE["block"]])), *[T.StructField(c, T.LongType()) for c in ("first", "before")]])
ORDER = ["_id", "surrogate_key"]


def place_of(file: str) -> str:
    """A file's path alone; scans and listings write the scheme and special characters before it in different ways."""
    return unquote(urlsplit(file).path)


@dataclass(frozen=True)
class Written:
    """A table that is complete but that no reader sees yet."""

    folder: str
    rows: int
    facts: dict = field(default_factory=dict)


class Lake:
    """``base_log`` are event rows loaded earlier and kept elsewhere; they belong to the log but are never rewritten."""

    def __init__(self, spark: SparkSession, path: str, base_log: list[DataFrame] | None = None):
        self.spark, self.path, self.base_log = spark, path, base_log or []
        self.snapshots = Snapshots(spark, path)

    def _read(self, table: str, schema: T.StructType, version: Version | None = None) -> DataFrame:
        paths = (version or self.snapshots.version()).paths(table)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def has(self, table: str) -> bool:
        return bool(self.snapshots.version().paths(table))

    # Loads

    def load(self, lines: DataFrame, load_id: str, only_new: bool = False) -> dict:
        """Add the event lines of ``lines`` to the log as load ``load_id`` and its bad lines to the quarantine.

        Lines are parsed once; the counts are those of the stored rows. With
        ``only_new``, files that another load holds already are left out.
        """
        before = self.snapshots.version()
        if only_new:
            others = [p for part, paths in before.tables.get("files", {}).items() if part != load_id for p in paths]
            if others:
                known = self.spark.read.schema(FILES).parquet(*others).select("path").distinct()
                lines = lines.join(broadcast_if_small(known), "path", "left_anti")
        folder = self.snapshots.new_folder("landed")
        bad_text = F.when(F.col("kind") != KIND_EVENT, F.col("line")).alias("line")
        block = F.col("block") if "block" in lines.columns else F.lit(None).cast("long").alias("block")
        classify_lines(lines).select("path", block, F.col("line_no").cast("long").alias("line_no"), "landed_at", bad_text, *log_columns(), "kind").write.partitionBy(
            "kind").option("compression", "zstd").parquet(folder)
        stored = self.spark.read.schema(T.StructType([*PLACE, KIND])).parquet(folder)
        files = self.snapshots.new_folder("files")
        of = lambda *kinds: F.count(F.when(F.col("kind").isin(*kinds), 1))
        stored.groupBy("path").agg(
            F.max("landed_at").alias("landed_at"), F.count("*").alias("lines"), of(KIND_EVENT).alias("events"), of(KIND_BLANK).alias("blank"),
            of(KIND_MALFORMED, KIND_NOT_OBJECT).alias("bad")).write.parquet(files)
        blocks = [self._write_blocks(stored)] if "block" in lines.columns else []
        total = self.spark.read.schema(FILES).parquet(files).agg(F.sum("events"), F.sum("bad")).first()
        facts = {"load": load_id, "rows_inserted": total[0] or 0, "quarantined": total[1] or 0}
        kinds = {k: f"{folder}/kind={k}" for k in (KIND_EVENT, KIND_MALFORMED, KIND_NOT_OBJECT)}
        there = {k: path for k, path in kinds.items() if self.snapshots.has(path)}
        self._publish_load(before, load_id, facts, log=[p for k, p in there.items() if k == KIND_EVENT],
                           quarantine=[p for k, p in there.items() if k != KIND_EVENT], files=[files], blocks=blocks)
        return {k: facts[k] for k in ("rows_inserted", "quarantined")}

    def _write_blocks(self, stored: DataFrame) -> str:
        """For each block of a file read in parts: its first ``line_no`` and the lines before it; one row for each block."""
        folder = self.snapshots.new_folder("blocks")
        earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        stored.groupBy("path", "block").agg(F.min("line_no").alias("first"), F.count("*").alias("n")).select(
            F.struct("path", "block").alias("place"), "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).write.parquet(folder)
        return folder

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Rows with ``line_no`` as the position in the file, from 1."""
        if self.has("blocks"):
            at = F.when(F.col("first").isNull(), F.col("line_no")).otherwise(F.col("line_no") - F.col("first") + F.col("before") + 1)
            rows = rows.withColumn("place", F.struct("path", "block")).join(
                broadcast_if_small(self._read("blocks", BLOCKS)), "place", "left").withColumn("line_no", at)
        return rows.drop("block", "place", "first", "before")

    def load_rows(self, rows: DataFrame, load_id: str, files: DataFrame | None = None) -> dict:
        """Add rows that are event rows already as load ``load_id``; ``files`` are the landed files they came from."""
        before = self.snapshots.version()
        folder, listed = self.snapshots.new_folder("landed"), self.snapshots.new_folder("files")
        n = tables.replace(rows.select(*schemas.LOG_COLUMNS), folder)["rows_written"]
        if files is not None:
            files.select(*FILES.names).write.parquet(listed)
        facts = {"load": load_id, "rows_inserted": n, "quarantined": 0}
        self._publish_load(before, load_id, facts, log=[folder] if n else [], quarantine=[], files=[listed] if files is not None else [])
        return {k: facts[k] for k in ("rows_inserted", "quarantined")}

    def _publish_load(self, before: Version, load_id: str, facts: dict, **parts: list[str]) -> None:
        self.snapshots.publish(before, {t: {**before.tables.get(t, {}), load_id: paths} for t, paths in parts.items()}, facts)
        log_msg.info("load %s: %s", load_id, facts)

    def appended(self, load_id: str | None = None) -> DataFrame:
        """Event rows that loads added, of one load if named."""
        version = self.snapshots.version()
        if load_id is not None:
            version = Version(tables={"log": {load_id: version.tables.get("log", {}).get(load_id, [])}})
        return self._read("log", schemas.LOG, version)

    def landed(self) -> DataFrame:
        """The appended rows with the ``path``, ``line_no`` and ``landed_at`` of their lines."""
        return self._placed(self._read("log", T.StructType([f for f in PLACE if f.name != "line"] + list(schemas.LOG))))

    def quarantine(self) -> DataFrame:
        """Bad lines with path and line number."""
        return self._placed(self._read("quarantine", PLACE))

    def files(self) -> DataFrame:
        """The loaded files, with the lines, events, blank and bad lines of each."""
        return self._read("files", FILES)

    def log(self) -> DataFrame:
        """All event rows, earlier ones included."""
        out = self.appended()
        for base in self.base_log:
            out = base.select(*schemas.LOG_COLUMNS).unionByName(out)
        return out

    # History and reduced table

    def write_history(self, log: DataFrame | None = None) -> Written:
        """Write the history of the whole log, or of ``log``; nobody sees it before ``show``."""
        changes = stored_changes(flatten_changes(self.log() if log is None else log, checks=True))
        invalid = changes.where("bad_birthday").count()
        return self._write_versions(link_history(changes), {"invalid_birthdays": invalid})  # in order already

    def _write_versions(self, versions: DataFrame, facts: dict, sort_by: list[str] | None = None) -> Written:
        folder = self.snapshots.new_folder("users")
        rows = tables.replace(versions.select(*schemas.HISTORY_COLUMNS, *INTERNAL_COLUMNS), folder, sort_by=sort_by)["rows_written"]
        return Written(folder, rows, facts)

    def write_reduced(self, history: Written | None, as_of: dt.date) -> Written:
        """Write the reduced table of a history just written, or of the visible one."""
        versions = self.spark.read.parquet(history.folder) if history else self.history()
        folder = self.snapshots.new_folder("users_without_pii")
        return Written(folder, tables.replace(reduce_pii(versions, as_of), folder, sort_by=ORDER)["rows_written"])

    def show(self, **written: Written) -> dict:
        """Make finished tables visible together; returns the rows of each and what was noted while writing."""
        facts = {f"{table}_rows": w.rows for table, w in written.items()}
        for w in written.values():
            facts.update(w.facts)
        self.snapshots.publish(self.snapshots.version(), {table: {"all": [w.folder]} for table, w in written.items()}, facts)
        log_msg.info("refresh: %s", facts)
        return facts

    def rebuild(self, as_of: dt.date, check: Callable[[DataFrame], None] | None = None) -> dict:
        """Rebuild history and reduced table from the whole log; readers see both change at once.

        ``check`` gets the new history first and may raise an error; then both
        tables stay as they are.
        """
        history = self.write_history()
        if check:
            check(self.spark.read.parquet(history.folder))
        return self.show(users=history, users_without_pii=self.write_reduced(history, as_of))

    def refresh_after(self, load_id: str, as_of: dt.date) -> dict | None:
        """Bring both tables up to date after one load; a load without rows changes nothing and gives None.

        Only users with events in the load are put in sequence anew, from their
        stored versions and the new events. Stored versions keep their surrogate
        keys and the new ones get the next free keys.
        """
        if not self.snapshots.version().tables.get("log", {}).get(load_id):
            return None
        if not self.has("users"):
            return self.rebuild(as_of)
        added = stored_changes(flatten_changes(self.appended(load_id)))
        history = self._write_versions(extend_history(self.versions(), added), {"load": load_id}, sort_by=ORDER)
        return self.show(users=history, users_without_pii=self.write_reduced(history, as_of))

    def erase_deleted(self, as_of: dt.date) -> dict:
        """Erase the personal data of users whose latest version is a delete, then rebuild both tables.

        Their events stay, with the user's id as payload.  Only files that hold
        such data are written anew.  Returns the users and rows erased; when
        nothing is left to erase, nothing changes.
        """
        before = self.snapshots.version()
        latest = self.versions().where("_id is not null").groupBy("_id").agg(F.max(F.struct(version_rank(), "is_deleted")).alias("v"))
        erased = broadcast_if_small(stage(latest.where("v.is_deleted").select(F.col("_id").alias("_erased")), "erased"))
        user = F.when(F.col("object") == "users", F.get_json_object("payload", "$._id"))
        bare = F.to_json(F.struct(F.col("_erased").alias("_id")))
        log = self.appended().select("*", F.col("_metadata.file_path").alias("_file"))
        marked = log.join(erased, user == F.col("_erased"), "left")
        personal = F.col("_erased").isNotNull() & ~(
            F.col("payload").eqNullSafe(bare) & F.col("update_description").isNull() & F.col("raw_json").isNull())
        held = marked.where(personal).groupBy("_file", "_erased").agg(F.count("*").alias("rows"))
        held = stage(held, "personal")
        files = {place_of(r["_file"]) for r in held.select("_file").distinct().collect()}  # as many names as the scan itself lists
        facts = dict(zip(("users_erased", "rows_erased"), held.agg(F.count_distinct("_erased"), F.coalesce(F.sum("rows"), F.lit(0))).first()))
        if not files:
            return facts
        clean = [F.when(F.col("_erased").isNull(), F.col(c)).otherwise(bare if c == "payload" else F.lit(None)).alias(c)
                 if c in ("payload", "update_description", "raw_json") else F.col(c) for c in schemas.LOG_COLUMNS]
        parts, done = {}, 0
        for load_id, paths in before.tables["log"].items():
            listed = [unquote(f) for f in self.spark.read.schema(schemas.LOG).parquet(*paths).inputFiles()] if paths else []
            rewrite = [f for f in listed if place_of(f) in files]
            if rewrite:
                folder = self.snapshots.new_folder("landed")
                self.spark.read.schema(LANDED).parquet(*rewrite).join(erased, user == F.col("_erased"), "left").select(
                    *[f.name for f in PLACE], *clean).write.option("compression", "zstd").parquet(folder)
                paths = [f for f in listed if place_of(f) not in files] + [folder]
            parts[load_id], done = paths, done + len(rewrite)
        if done != len(files):
            raise RuntimeError(f"{len(files) - done} files with data to erase were not found in the log")
        self.snapshots.publish(before, {"log": parts}, facts)
        return facts | self.rebuild(as_of)

    def versions(self) -> DataFrame:
        """The history with the columns that a later refresh needs to place new versions."""
        return self.spark.read.parquet(*self.snapshots.version().paths("users"))

    def history(self) -> DataFrame:
        return self.versions().select(*schemas.HISTORY_COLUMNS)

    def reduced(self) -> DataFrame:
        return self.spark.read.parquet(*self.snapshots.version().paths("users_without_pii"))


def stored_reduced(lake: Lake, as_of: dt.date) -> DataFrame:
    """The reduced table with ages as of a date, written once for each date."""
    name = f"users_without_pii_{as_of:%Y%m%d}"
    if not lake.has(name):
        lake.show(**{name: lake.write_reduced(None, as_of)})
    return lake.spark.read.parquet(*lake.snapshots.version().paths(name))

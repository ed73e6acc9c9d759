"""Type-2 history of a keyed changelog (silver).

Every change event becomes one version.  The versions of a key are ordered by
the sort keys as numbers, then the event id; a version is valid from its own
source time to the next version's source time (or ``9999-12-31`` when that is
NULL or there is none).  A version is current exactly when that next time is
NULL and it is not a delete, so a delete closes its predecessor and stays open
but not current.  Surrogate keys number all versions 1..N in key order.

Late and out-of-order events need no special handling: a late event takes its
place in the sequence and changes its predecessor's interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdlake import schemas
from scdlake.functions.events import END_OF_TIME
from scdlake.operators.joins import broadcast_if_small
from scdlake.operators.sequence import number_and_link
from scdlake.session import stage

# Versions that one task puts in sequence.
VERSION_BLOCK = 1 << 16
# Stored beside the history's columns so that later versions find their place.
INTERNAL_COLUMNS = ["uuid", "_tiebreak"]
# What decides the order of versions, and what links them.
SEQUENCE_COLUMNS = ["sort_key_1", "sort_key_2", "uuid", "source_ts", "_tiebreak"]


def with_tiebreak(changes: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """A hash of the whole change, the last sort column, so that versions equal
    in sort keys, event id and time still get a deterministic order.
    ``exclude`` names bookkeeping columns left out of the hash."""
    skip = {"_tiebreak", *exclude}
    cols = [F.col(c).cast("string") for c in changes.columns if c not in skip]
    return changes.withColumn("_tiebreak", F.xxhash64(*cols))


def stored_changes(changes: DataFrame) -> DataFrame:
    """Typed change rows (see ``flatten_changes``), parsed once and stored with a number for each row."""
    return stage(with_tiebreak(changes, exclude=("bad_birthday", "run_id")).withColumn("_row", F.monotonically_increasing_id()), "changes")


def with_validity(rows: DataFrame) -> DataFrame:
    """Validity interval and current flag in place of ``source_ts`` and ``next_source_ts``."""
    next_ts = F.col("next_source_ts")
    return rows.withColumns({
        "valid_from": F.col("source_ts"),
        "valid_to": F.coalesce(next_ts, F.lit(END_OF_TIME).cast("timestamp_ntz")),
        "is_current": next_ts.isNull() & F.coalesce(~F.col("is_deleted"), F.lit(False)),
    }).drop("source_ts", "next_source_ts")


def link_history(stored: DataFrame, key: str = "_id") -> DataFrame:
    """The history of ``stored_changes``, with ``INTERNAL_COLUMNS``, in key and version order.

    ``SEQUENCE_COLUMNS``, the key and ``is_deleted`` are enough; other columns are carried along.
    """
    return with_validity(number_and_link(stored, key, SEQUENCE_COLUMNS, "source_ts", "surrogate_key", VERSION_BLOCK))


def history(changes: DataFrame, key: str = "_id") -> DataFrame:
    """The 24-column history of typed change rows."""
    return link_history(stored_changes(changes), key).select(*schemas.HISTORY_COLUMNS)


def as_changes(versions: DataFrame) -> DataFrame:
    """Stored versions as the change rows they were made from, with their surrogate keys."""
    return versions.withColumnRenamed("valid_from", "source_ts").drop("valid_to", "is_current")


def extend_history(versions: DataFrame, added: DataFrame, key: str = "_id") -> DataFrame:
    """Add new changes (``stored_changes``) to a stored history without renumbering it.

    Stored versions keep their surrogate keys; new ones get the next free keys,
    in key and version order.  Intervals and flags follow the version order, so a
    late event may change them for a stored version.  Users without new events
    keep their versions as they are.
    """
    last = versions.agg(F.max("surrogate_key")).first()[0] or 0
    touched = broadcast_if_small(stage(added.select(F.struct(key).alias("_key")).distinct(), "touched"))
    known = versions.withColumn("_key", F.struct(key))
    redo = as_changes(known.join(touched, "_key", "left_semi").drop("_key"))
    rows = redo.unionByName(added.withColumn("surrogate_key", F.lit(None).cast("bigint")).select(redo.columns))
    order = ["sort_key_1", "sort_key_2", "uuid", "surrogate_key", "source_ts", "_tiebreak"]
    new = F.when(F.col("surrogate_key").isNull(), 1)
    linked = with_validity(number_and_link(rows, key, order, "source_ts", "_number", VERSION_BLOCK, counted=new))
    linked = linked.withColumn("surrogate_key", F.coalesce("surrogate_key", F.col("_number") + last))
    return known.join(touched, "_key", "left_anti").select(versions.columns).unionByName(linked.select(versions.columns))


def renumber(versions: DataFrame, key: str = "_id") -> DataFrame:
    """Number stored versions (with ``INTERNAL_COLUMNS``) 1..N in key and
    version order again; intervals and flags are kept as they are."""
    order = ["sort_key_1", "sort_key_2", "uuid", "valid_from", "_tiebreak", "_old_key"]
    old = versions.withColumnRenamed("surrogate_key", "_old_key")
    return number_and_link(old, key, order, "valid_from", "surrogate_key", VERSION_BLOCK).select(versions.columns)

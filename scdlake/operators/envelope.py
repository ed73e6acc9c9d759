"""Landing-zone lines -> event-log rows.

A line is an *event* when its text, trimmed of white space, is exactly one
JSON object; *blank* when nothing is left after trimming; otherwise it goes to
the quarantine as ``malformed`` (not one complete JSON value) or
``not_object`` (valid JSON, but not an object).  Everything here is a narrow
projection: no shuffle, so it runs where the scan runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scdlake import schemas
from scdlake.functions.events import event_time

# White space of JSON, as the content of a character class.
WHITE_SPACE = r" \t\r\n"

# JSON as the standard has it: double quotes and finite numbers only.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

KIND_EVENT = "event"
KIND_BLANK = "blank"
KIND_MALFORMED = "malformed"
KIND_NOT_OBJECT = "not_object"


def line_kind(line: Column | str = "line") -> Column:
    """Classify a raw line as event, blank, malformed or not_object.

    A parse stops after the first value and ignores what follows.  So the text
    is read as the first element of an array whose second one is a hash of the
    text.  It is one complete value exactly when these two are found: with a
    stray bracket in the text, the array would close before the hash.
    """
    t = F.col(line) if isinstance(line, str) else line
    mark = F.xxhash64(t).cast("string")
    read = F.from_json(F.concat(F.lit("["), t, F.lit(","), mark, F.lit("]")), "array<string>", STRICT)
    complete = F.coalesce((F.size(read) == 2) & (F.get(read, F.lit(1)) == mark), F.lit(False))
    return (
        F.when(~t.rlike(f"[^{WHITE_SPACE}]"), F.lit(KIND_BLANK))
        .when(~complete, F.lit(KIND_MALFORMED))
        .when(t.rlike(rf"^[{WHITE_SPACE}]*\{{"), F.lit(KIND_EVENT))
        .otherwise(F.lit(KIND_NOT_OBJECT))
    )


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``kind`` to every landing-zone line."""
    return lines.withColumn("kind", line_kind(line))


def log_columns(line: str = "line") -> list[Column]:
    """The 11 log columns computed from an event line.

    Nested members (sort keys, source metadata, payload, update description)
    stay compact JSON text with nulls kept; the times become UTC wall time;
    ``raw_json`` is the whole event, compact.
    """
    e = F.from_json(line, schemas.ENVELOPE)
    return [
        e["uuid"].alias("uuid"),
        event_time(e["read_timestamp"]).alias("read_ts"),
        event_time(e["source_timestamp"]).alias("source_ts"),
        e["object"].alias("object"),
        e["read_method"].alias("read_method"),
        e["stream_name"].alias("stream_name"),
        e["sort_keys"].alias("sort_keys"),
        e["source_metadata"].alias("source_metadata"),
        e["payload"].alias("payload"),
        e["update_description"].alias("update_description"),
        F.get_json_object(line, "$").alias("raw_json"),
    ]


def events_to_log(events: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Normalise event lines into the 11 log columns; ``keep`` names extra
    input columns to carry along (for locations or batch ids)."""
    return events.select(*(keep or []), *log_columns(line))


def lines_to_log(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Event lines of ``lines`` as log rows; blank and bad lines are left out
    (``quarantine`` returns the bad ones)."""
    return events_to_log(lines.where(line_kind("line") == KIND_EVENT), keep=keep)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every line that is neither blank nor an event, with its location and
    reason: ``path, line_no, reason, line``."""
    k = line_kind("line")
    return lines.where((k != KIND_EVENT) & (k != KIND_BLANK)).select(
        "path", "line_no", k.alias("reason"), "line"
    )


def empty_log(spark) -> DataFrame:
    """An empty frame with the log schema (for missing input)."""
    return spark.createDataFrame([], schemas.LOG)

"""Expressions over event envelopes, times and landing paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open validity intervals end at this instant.
END_OF_TIME = dt.datetime(9999, 12, 31, 0, 0, 0)

# A landing path: <collection>/YYYY/MM/DD/HH/mm/<file name>.
FOLDER_PATTERN = r"^(?:.*/)?[^/]+/(\d{4})/(\d{2})/(\d{2})/(\d{2})/(\d{2})/[^/]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(c: Column | str) -> Column:
    """ISO 8601 text -> UTC wall time (timestamp_ntz), microseconds kept.

    A ``Z`` or numeric offset is applied; text that is not a timestamp gives
    NULL.  Needs a UTC session time zone (see ``scdlake.session.use_utc``).
    """
    return F.try_to_timestamp(_col(c)).cast("timestamp_ntz")


def valid_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text -> date; anything else (day-first, 30 February,
    month 13, empty) gives NULL instead of failing the job."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def sort_key(sort_keys_json: Column | str, position: int) -> Column:
    """Element ``position`` (0-based) of a JSON integer array, NULL if absent."""
    arr = F.from_json(_col(sort_keys_json), "array<bigint>")
    return F.get(arr, position)


def version_order(prefix: str = "") -> list[Column]:
    """Sort order of the versions of one key: sort keys as numbers, then uuid,
    then tie-breakers that make byte-identical redeliveries interchangeable.
    NULLs sort last."""
    return [
        F.col(prefix + "sort_key_1").asc_nulls_last(),
        F.col(prefix + "sort_key_2").asc_nulls_last(),
        F.col(prefix + "uuid").asc_nulls_last(),
        F.col(prefix + "source_ts").asc_nulls_last(),
        F.col(prefix + "_tiebreak").asc_nulls_last(),
    ]


def folder_minute(path: Column | str) -> Column:
    """The capture minute encoded in a landing path, as timestamp_ntz."""
    p = _col(path)
    parts = [F.regexp_extract(p, FOLDER_PATTERN, i) for i in range(1, 6)]
    text = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit(" "),
                    parts[3], F.lit(":"), parts[4], F.lit(":00"))
    return F.when(p.rlike(FOLDER_PATTERN), F.try_to_timestamp(text).cast("timestamp_ntz"))


def minute_folder(logical_date: dt.datetime, collection: str = "users") -> str:
    """Folder of the minute of ``logical_date``; seconds and fraction are ignored.

    >>> minute_folder(dt.datetime(2026, 3, 9, 4, 5, 58))
    'users/2026/03/09/04/05/'
    """
    if logical_date is None:
        raise ValueError("a logical date is required")
    return f"{collection}/{logical_date:%Y/%m/%d/%H/%M}/"


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both are truncated
    to the minute first, so 10:00:59 -> 10:01:01 counts 1."""
    s = F.date_trunc("minute", _col(start))
    e = F.date_trunc("minute", _col(end))
    return F.timestamp_diff("MINUTE", s, e)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, with microsecond fractions, as double."""
    return (F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))) / 1e6

"""Words, word hashes and column-wise text functions shared by the operators.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. ``bytes.split()`` cuts at exactly these
characters, so words are taken from the UTF-8 bytes of a text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that a task turns into numpy arrays at a time.
SLICE_BYTES = 1 << 20
#: Rows that Spark hands to a Python worker at a time; its default of 10,000 long texts fills the memory of both.
BATCH_ROWS = 1000
#: Longest stretch of bytes hashed at once; longer texts are hashed in pieces cut between words.
PIECE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and of its inverse."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(data: np.ndarray, separator: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word in a text's bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separator[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: bytes, separator: np.ndarray = SPACE) -> np.ndarray:
    """A 64-bit hash of each word of the text, in order."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = spans(data, separator)
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + PIECE, "right")))
        part = data[low:ends[last - 1]]
        up, down = powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[b] - sums[a]) * down[a])
        first = last
    return out


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` consecutive word hashes; none if there are fewer words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    up, down = powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * down[:len(words) - n + 1])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a column of texts or lists that hold at most ``limit`` bytes, or one row."""
    lists = pa.types.is_list(column.type)
    lengths = pa.compute.list_value_length(column) if lists else pa.compute.binary_length(column)
    sizes = np.cumsum(np.asarray(lengths.fill_null(0), np.int64) * (8 if lists else 1))
    first = 0
    while first < len(column):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield first, last
        first = last


def texts(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; a null is an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def use_small_batches(df: DataFrame) -> None:
    """Let the session send texts to Python workers ``BATCH_ROWS`` at a time."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def release_memory() -> None:
    """Give what a finished task used back to the machine.

    Spark keeps Python workers for later tasks, so several are alive at a time,
    and each would hold the freed memory of its largest task.
    """
    _powers.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def add_columns(
    df: DataFrame,
    source: str,
    fields: T.StructType,
    compute: Callable[[pa.Array], list[pa.Array]],
    end: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Append columns calculated from the text column ``source`` to every row.

    ``compute`` gets a piece of the column at a time and returns one array for
    each field; ``end`` is called when a task ends. A column of the input with the
    name of a new one is replaced.
    """
    use_small_batches(df)
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    hidden = source.lower() in new
    feed = df.select(*[df[f"`{f.name}`"] for f in kept], *([df[source].alias("_source")] if hidden else []))
    column = "_source" if hidden else source
    names = [f.name for f in kept] + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                read = batch.column(batch.schema.get_field_index(column))
                for a, b in slices(read):
                    old = [batch.column(i).slice(a, b - a) for i in range(len(kept))]
                    yield pa.RecordBatch.from_arrays(old + compute(read.slice(a, b - a)), names)
        finally:
            end()
            release_memory()

    return feed.mapInArrow(run, T.StructType(kept + list(fields)))

"""Texts rearranged so that a model learns to fill in a missing middle.

A text is a run of units: code points by default, or whatever a pattern
describes. One full match of the repeated unit keeps the end of every
repetition, so the number of units and the offset after any of them are read
off the match. Two cuts part the text into prefix, middle and suffix, and marks
before each part tell which is which.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scdlake.llm.words import use_small_batches

#: What comes before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Most units in a match; each takes about 100 bytes until the match is let go. Longer texts take several matches.
MOST_UNITS = 1 << 18


@lru_cache(maxsize=8)
def patterns(unit: str, most: int) -> tuple[regex.Pattern, regex.Pattern]:
    """A run of units that keeps each repetition, and a stretch of at most ``most`` units."""
    return regex.compile(f"(?s)({unit})*+"), regex.compile(f"(?s)(?:{unit}){{1,{most}}}+")


def unit_ends(text: str, unit: str = ".", most: int = MOST_UNITS) -> np.ndarray:
    """Offset after each unit of the text; a text that isn't a run of units counts as one."""
    units, stretch = patterns(unit, most)
    found, at = [np.empty(0, np.int64)], 0
    while at < len(text):
        part = stretch.match(text, at) if len(text) - at > most else None
        end = part.end() if part else len(text)
        match = units.fullmatch(text, at, end)
        if match is None:
            return np.array([len(text)])
        found.append(np.array(match.ends(1), np.int64))
        at = end
    return np.concatenate(found)


def cuts(unit: str):
    """Function of texts and two numbers for each: units, and code points before the first and the second cut."""

    def compute(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        rows = []
        for text, x, y in zip(texts, a.to_pylist(), b.to_pylist()):
            ends = unit_ends(text.as_py() or "", unit)
            first, second = sorted((x % (len(ends) + 1), y % (len(ends) + 1)))
            rows.append((len(ends), int(ends[first - 1]) if first else 0, int(ends[second - 1]) if second else 0))
        return pa.StructArray.from_arrays(
            [pa.array(values, pa.int64()) for values in (zip(*rows) if rows else ([], [], []))], ["n", "first", "second"])

    return F.arrow_udf(compute, "struct<n: long, first: long, second: long>")


def fill_in_middle(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    unit: str = ".",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Append ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` (the text as it is, without numbers of characters). Empty texts,
    texts that contain a mark and ``plain_percent`` of the others stay plain;
    ``suffix_first_percent`` of those cut have the suffix first. A null text is
    an empty one. All draws come from a hash of ``seed`` and the key, so they
    are the same in every run; rows that repeat a key, or have none, share their
    draws. ``unit`` is a pattern without groups that matches no empty string.
    Columns with the names of new ones are replaced.
    """
    use_small_batches(df)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = [F.contains(whole, F.lit(mark)) for mark in marks]
    plain = (whole == "") | marked[0] | marked[1] | marked[2] | (draw[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    new = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = [c for c in df.columns if c.lower() not in new]
    cut = df.select(*[F.col(f"`{c}`") for c in kept], whole.alias("_whole"), form.alias("form"), cuts(unit)(whole, draw[0], draw[1]).alias("_cut"))
    first, second = F.col("_cut.first"), F.col("_cut.second")
    between = lambda start, end: F.substring(F.col("_whole"), (start + 1).cast("int"), (end - start).cast("int"))
    prefix = F.concat(F.lit(marks[0]), between(F.lit(0), first))
    suffix = F.concat(F.lit(marks[1]), between(second, F.length("_whole")))
    middle = F.concat(F.lit(marks[2]), between(first, second))
    output = (F.when(F.col("form") == "plain", F.col("_whole"))
              .when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle)))
    placed = F.col("form") != "plain"
    return cut.select(
        *[F.col(f"`{c}`") for c in kept], F.col("_cut.n").alias("n"), "form", F.when(placed, first).alias("prefix_chars"),
        F.when(placed, second - first).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in marks))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))

"""Secrets in whole texts: known forms, and random strings found by how badly they tokenize.

A vocabulary of frequent byte sequences spends about one token on each word
part, so ordinary strings have several characters to a token. Keys and
passwords drawn at random have about one and a half. A long run of key
characters with a low ratio is taken for a secret, unless it has the form of a
digest or identifier that is published on purpose.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scdlake.llm.bpe import encoding, forget_tables, ship
from scdlake.llm.words import add_columns

#: Known forms by kind, in the order in which spans with one start are listed.
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Fewest characters of an assigned value that counts as a secret.
SHORTEST_VALUE = 8
#: Fewest characters of a string that is measured, and the runs in which such strings stand.
SHORTEST_RANDOM = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
#: Digests (hexadecimal, of a usual length), UUIDs, plain numbers, and identifiers
#: and paths made of short parts that are a word, a number or a word with a number.
KNOWN_FORM = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-9_+/-]+"
    r"|[+/_-]*(?:(?:[A-Z]?[a-z]{1,14}|[A-Z]{1,15}|[a-z]{0,11}[0-9]{1,4})(?:[+/_-]+|$))+"
)
#: Characters to a token below which a string counts as random.
RANDOM_RATIO = 2.1
#: The same for a string that could be a long word: letters, at most the first in upper case.
WORD = re.compile(r"[A-Z]?[a-z]+")
WORD_RATIO = 1.75

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
]))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
KINDS = ("assign", "access", "hex", "random")


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of each secret of a known form."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
    for kind, form in ((1, ACCESS), (2, HEX)):
        found += [(m.start(), kind, m.end()) for m in form.finditer(text)]
    return found


def unknown_parts(start: int, end: int, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """What the ``known`` spans leave of a run of key characters."""
    out = []
    for a, _, b in sorted(known):
        if start < b and a < end:
            out.append((start, a))
            start = b
    return out + [(start, end)]


def secret_spans(texts: list[str], tokens_in, ratio: float = RANDOM_RATIO) -> list[list[tuple[int, int, int]]]:
    """Spans of all kinds for each text; ``tokens_in`` counts the tokens of each of a list of strings."""
    out, open_ = [], []
    for i, text in enumerate(texts):
        found = known_spans(text)
        out.append(found)
        for m in CANDIDATE.finditer(text):
            for a, b in unknown_parts(m.start(), m.end(), found):
                part = text[a:b].rstrip("+/_-")
                b, a = a + len(part), a + len(part) - len(part := part.lstrip("+/_-"))
                if len(part) >= SHORTEST_RANDOM and not KNOWN_FORM.fullmatch(part):
                    open_.append((i, a, b, part))
    counts = tokens_in([x[3] for x in open_]) if open_ else []
    for (i, start, end, part), n in zip(open_, counts):
        if end - start < n * (min(ratio, WORD_RATIO) if WORD.fullmatch(part) else ratio):
            out[i].append((start, 3, end))
    return [sorted(x) for x in out]


def counter(name: str):
    """Token counts of strings under the shipped vocabulary."""
    return lambda strings: np.diff(np.asarray(encoding(name).encode(pa.array(strings, pa.string())).offsets))


def find_secrets(df: DataFrame, ranks_path: str, text: str = "text", out: str = "secrets") -> DataFrame:
    """Append ``out``: kind, start and end (code points, end exclusive) of each secret of the whole text.

    Kinds: ``assign`` (a value given to a name like password), ``access`` (cloud
    access key), ``hex`` (long hexadecimal run) and ``random`` (low characters
    to a token, in what the other spans leave), by start, then in this order. A null
    text is an empty one and has an empty list.
    """
    name = ship(df, ranks_path)

    def compute(column: pa.Array) -> list[pa.Array]:
        rows = secret_spans([x or "" for x in column.to_pylist()], counter(name))
        return [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in row] for row in rows], _ARROW)]

    return add_columns(df, text, T.StructType([T.StructField(out, SPANS)]), compute, forget_tables)


def redact_secrets(df: DataFrame, ranks_path: str, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; overlapping spans become one. Other texts, nulls too, stay as they are."""
    name = ship(df, ranks_path)

    def clean(whole: str, found: list[tuple[int, int, int]]) -> str:
        parts, at = [], 0
        for start, _, end in found:
            if start >= at:
                parts += [whole[at:start], mark]
            at = max(at, end)
        return "".join(parts) + whole[at:]

    def compute(column: pa.Array) -> list[pa.Array]:
        rows = column.to_pylist()
        found = secret_spans([x or "" for x in rows], counter(name))
        return [pa.array([clean(x, f) if f else x for x, f in zip(rows, found)], pa.string())]

    columns = df.columns
    return add_columns(df, text, T.StructType([T.StructField(text, T.StringType())]), compute, forget_tables).select(columns)

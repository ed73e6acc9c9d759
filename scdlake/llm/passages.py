"""Removal of passages that other documents hold word for word.

Every window of consecutive words has a phrase that is picked by its content
alone: the one with the least hash. A window that recurs brings its phrase
along, so the phrases found in two documents or more point to all recurring
passages. They are compiled into Aho-Corasick automata over word numbers, one
for each shard of the stored texts with the phrases that occur there, and all
documents stream through theirs. Only the windows around the places that the
automaton finds are compared over the corpus, by hashes of all their words.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdlake.llm.shards import shard, store_rows, stream_with
from scdlake.llm.words import gram_hashes, slices, texts, use_small_batches, word_hashes
from scdlake.operators.joins import broadcast_if_small
from scdlake.session import stage

#: Words of a phrase that stands for a window.
PHRASE = 8
#: Words that go through an automaton at a time.
STRETCH = 1 << 18
#: Parts into which the places of one window are dealt.
PARTS = 8
LAST = np.uint64(2**64 - 1)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    out = values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def word_numbers(hashes: np.ndarray) -> np.ndarray:
    """The letters of the automata: 32 bits of each word's hash. Words that share them only add places to compare."""
    return hashes.astype(np.uint32)


def phrases_of(text: bytes, window: int) -> np.ndarray:
    """Word numbers of the distinct phrases that are the least of some window, a row for each."""
    hashes = word_hashes(text)
    if len(hashes) < window:
        return np.empty((0, PHRASE), np.uint32)
    found, width = gram_hashes(hashes, PHRASE), window - PHRASE + 1
    edge = np.zeros(width - 1, np.uint64)
    least = sliding(np.concatenate([edge, sliding(found, width, np.minimum), edge]), width, np.maximum)
    at = np.flatnonzero(least == found)
    _, first = np.unique(found[at], return_index=True)
    return np.lib.stride_tricks.sliding_window_view(word_numbers(hashes), PHRASE)[at[first]]


def compiled(phrases: np.ndarray) -> ahocorasick.Automaton | None:
    """An automaton for phrases given as rows of word numbers; none for no phrases."""
    machine = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for phrase in phrases.tolist():
        machine.add_word(tuple(phrase))
    machine.make_automaton()
    return machine if len(phrases) else None


def located(numbers: np.ndarray, machine: ahocorasick.Automaton) -> np.ndarray:
    """First words of every occurrence of the automaton's phrases."""
    out = []
    for a in range(0, len(numbers), STRETCH):
        stretch = tuple(numbers[a:a + STRETCH + PHRASE - 1].tolist())
        out += [a + end - PHRASE + 1 for end, _ in machine.iter(stretch)]
    return np.array(out, np.int64)


def recurring_windows(text: bytes, machine: ahocorasick.Automaton, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows whose least phrase is one that the automaton finds."""
    hashes = word_hashes(text)
    starts = located(word_numbers(hashes), machine) if len(hashes) >= window else []
    if not len(starts):
        return np.empty(0, np.int64), hashes[:0]
    found, width = gram_hashes(hashes, PHRASE), window - PHRASE + 1
    placed = np.full(len(found), LAST)
    placed[starts] = found[starts]
    at = np.flatnonzero(sliding(placed, width, np.minimum) == sliding(found, width, np.minimum))
    return at, gram_hashes(hashes, window)[at]


def covered(n_words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of a document's words lie in a window with one of these starts."""
    depth = np.zeros(n_words + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + window, -1)
    return np.cumsum(depth)[:-1] > 0


def phrase_rows(stored: DataFrame, window: int) -> DataFrame:
    """``row``, ``doc`` and ``phrase`` (its word numbers as bytes) for every phrase that stands for a window."""
    use_small_batches(stored)

    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column("body")):
                piece = batch.slice(a, b - a)
                found = [phrases_of(body, window) for body in texts(piece.column("body"))]
                sizes = [len(x) for x in found]
                ends = np.arange(sum(sizes) + 1, dtype=np.int32) * (4 * PHRASE)
                phrases = pa.Array.from_buffers(pa.binary(), sum(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(found).tobytes())])
                at = np.repeat(np.arange(len(found)), sizes)
                yield pa.RecordBatch.from_arrays([piece.column(c).take(pa.array(at)) for c in ("row", "doc")] + [phrases], ["row", "doc", "phrase"])

    return stored.where("doc is not null").mapInArrow(run, "row long, doc long, phrase binary")


def window_rows(stored: DataFrame, needed: DataFrame, window: int) -> DataFrame:
    """``row``, ``doc``, ``start`` and ``words`` (hash) of every window that may recur.

    ``needed`` has for each ``shard`` a ``phrase`` to look for or a ``copy``, a row to pass over.
    """
    def begin(side: pa.Table):
        phrases = b"".join(side["phrase"].drop_null().to_pylist())
        machine = compiled(np.frombuffer(phrases, np.uint32).reshape(-1, PHRASE))
        copies = set(side["copy"].drop_null().to_pylist())

        def find(piece: pa.RecordBatch) -> pa.RecordBatch:
            rows, docs = (piece.column(c).to_pylist() for c in ("row", "doc"))
            searched = [i for i, row in enumerate(rows) if machine and docs[i] is not None and row not in copies]
            found = [recurring_windows(body, machine, window) for body in texts(piece.column("body").take(pa.array(searched, pa.int64())))]
            at = pa.array(np.repeat(np.array(searched, np.int64), [len(starts) for starts, _ in found]))
            return pa.RecordBatch.from_arrays([
                piece.column("row").take(at), piece.column("doc").take(at),
                pa.array(np.concatenate([np.empty(0, np.int64), *[s for s, _ in found]]).astype(np.int32)),
                pa.array(np.concatenate([np.empty(0, np.uint64), *[h for _, h in found]]).view(np.int64))], ["row", "doc", "start", "words"])

        return find

    return stream_with(stored, needed, "body", begin, "row long, doc long, start int, words long")


def without_marked(stored: DataFrame, marks: DataFrame, window: int) -> DataFrame:
    """Take the windows at the ``starts`` of each marked ``row`` out of it; without starts, all words go."""
    def begin(side: pa.Table):
        marked = dict(zip(side["row"].to_pylist(), side["starts"].combine_chunks()))

        def clean(piece: pa.RecordBatch) -> pa.RecordBatch:
            sizes, gone, kept = [], [], []
            for row, body in zip(piece.column("row").to_pylist(), texts(piece.column("body"))):
                words, starts = body.split(), marked.get(row)
                sizes.append(len(words))
                if starts is not None and len(words) >= window:
                    out = covered(len(words), np.asarray(starts.values, np.int64), window) if starts.is_valid else np.ones(len(words), bool)
                    words = [w for w, g in zip(words, out) if not g]
                gone.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            return pa.RecordBatch.from_arrays(
                [piece.column("doc"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                ["doc", "n_words", "n_removed", "kept"])

        return clean

    return stream_with(stored, marks, "body", begin, "doc long, n_words long, n_removed long, kept string")


def remove_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Take out each word covered by ``window`` consecutive words that also stand in a document with a smaller key.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by one space, for every row. Passages are judged on the texts
    as given, so the first document with a passage keeps it whole. A null text
    has no words. Rows that repeat a key take nothing from each other. Rows
    without a key take part in nothing and keep everything. The texts are stored
    once in the shared folder and never shuffled.
    """
    stored = store_rows(df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("body")))
    bodies = stored.where("doc is not null").select("row", "doc", F.unhex(F.md5("body")).alias("same"))
    firsts = bodies.groupBy("same").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    copies = stage(bodies.join(firsts, "same").where("doc > first").select("row"), "copies")

    phrases = phrase_rows(stored, window).join(broadcast_if_small(copies), "row", "left_anti").groupBy("phrase").agg(
        F.min("doc").alias("a"), F.max("doc").alias("b"), F.collect_set(shard()).alias("shards")).where("a < b")
    needed = phrases.select(F.explode("shards").alias("shard"), "phrase", F.lit(None).cast("long").alias("copy"))
    needed = needed.union(copies.select(shard(), F.lit(None).cast("binary"), "row"))

    windows = stage(window_rows(stored, needed, window), "windows")
    owners = windows.groupBy("words").agg(F.min("doc").alias("owner"), F.max("doc").alias("b")).where("owner < b")
    every = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    repeated = windows.withColumn("part", F.pmod(F.hash("row", "start"), F.lit(PARTS))).join(
        owners.select("words", "owner", every.alias("part")), ["words", "part"]).where("doc > owner").groupBy("row").agg(
        F.collect_list("start").alias("starts"))
    marks = repeated.select(shard(), "row", "starts").union(copies.select(shard(), "row", F.lit(None).cast("array<int>")))
    return without_marked(stored, marks, window).withColumnRenamed("doc", key)

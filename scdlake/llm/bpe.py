"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is cut by the split pattern; each distinct piece is encoded once per
task. Pieces are grouped by length into padded matrices of token ids. In each
round every row merges its leftmost pair of least rank, found through a hash
table of pairs, and the matrix is compacted by the one column that each merge
frees; finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scdlake.llm.words import add_columns

#: How the rank files cut a text into pieces before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_RANK = np.int32(2**31 - 1)
#: Longest piece that goes into a matrix; a longer one merges all its equal pairs in each round.
WIDEST = 256
#: Distinct stretches of text that a task remembers before it starts anew.
REMEMBERED = 100_000


class PairTable:
    """Hash table from a pair of token ids to the id of their concatenation."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        keys, values = np.array([p[0] for p in pairs], np.int64), np.array([p[1] for p in pairs], np.int32)
        at = self.slot(keys)
        while len(keys):
            free = self.keys[at] == -1
            _, first = np.unique(at, return_index=True)
            put = np.zeros(len(keys), bool)
            put[first] = True
            put &= free
            self.keys[at[put]], self.ranks[at[put]] = keys[put], values[put]
            keys, values, at = keys[~put], values[~put], (at[~put] + 1) & (len(self.keys) - 1)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_RANK`` where there is none; padding is negative and has none."""
        keys = left.astype(np.int64) << 32 | right
        found = np.full(keys.shape, NO_RANK)
        open_ = np.flatnonzero(right >= 0)
        keys, at = keys.ravel()[open_], self.slot(keys.ravel()[open_])
        while len(open_):
            seen = self.keys[at]
            hit = seen == keys
            found.ravel()[open_[hit]] = self.ranks[at[hit]]
            more = ~hit & (seen != -1)
            open_, keys, at = open_[more], keys[more], (at[more] + 1) & (len(self.keys) - 1)
        return found


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of each token of a vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoding:
    """Ranks of a vocabulary file, with the pieces encoded so far."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        self.doubtful = re.compile(r"\s ").search
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ends, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)
        self.chunk_index: dict[str, int] = {}
        self.chunk_ends, self.chunk_ids = self.ends, self.ids

    def merge(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the rows of a matrix of byte ids padded with -1.

        Returns the row numbers in the order in which rows were finished, their
        numbers of tokens, and their token ids one after the other.
        """
        ranks = np.full(rows.shape, NO_RANK)  # of the pair that begins in a column
        ranks[:, :-1] = self.pairs.find(rows[:, :-1], rows[:, 1:])
        where, order, sizes, ids = np.arange(len(rows)), [], [], []
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            done = least == NO_RANK
            if done.any():
                filled = rows[done] >= 0
                order.append(where[done])
                sizes.append(filled.sum(axis=1))
                ids.append(rows[done][filled])
                rows, ranks, where, at, least = rows[~done], ranks[~done], where[~done], at[~done], least[~done]
                if not len(rows):
                    break
            every = np.arange(len(rows))
            rows[every, at] = least
            left = np.ones(rows.shape, bool)
            left[every, at + 1] = False
            rows, ranks = rows[left].reshape(len(rows), -1), ranks[left].reshape(len(rows), -1)
            last = rows.shape[1] - 1
            ranks[every, at] = NO_RANK
            for row, begin in ((every[at < last], at[at < last]), (every[at > 0], at[at > 0] - 1)):
                ranks[row, begin] = self.pairs.find(rows[row, begin], rows[row, begin + 1])
        return np.concatenate(order), np.concatenate(sizes), np.concatenate(ids)

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Token ids of one long piece: each round merges every disjoint pair of the least rank, from the left."""
        while len(ids) > 1:
            ranks = self.pairs.find(ids[:-1], ids[1:])
            least = ranks.min()
            if least == NO_RANK:
                break
            at = np.flatnonzero(ranks == least)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            ids = ids.copy()
            ids[at] = least
            ids = np.delete(ids, at + 1)
        return ids

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not known yet."""
        coded = [piece.encode() for piece in pieces]
        sizes = np.array([len(x) for x in coded])
        order, counts, ids = [], [], []
        widths = np.where(sizes > WIDEST, 0, 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        for width in np.unique(widths):
            which = np.flatnonzero(widths == width)
            if not width:
                long = [self.merge_long(self.byte_ids[np.frombuffer(coded[i], np.uint8)]) for i in which]
                done, n, found = np.arange(len(which)), np.array([len(x) for x in long]), np.concatenate(long)
            else:
                filled = np.arange(width) < sizes[which, None]
                rows = np.full(filled.shape, -1, np.int32)
                rows[filled] = self.byte_ids[np.frombuffer(b"".join([coded[i] for i in which]), np.uint8)]
                done, n, found = self.merge(rows)
            order.append(which[done])
            counts.append(n)
            ids.append(found)
        known = len(self.index)
        self.index.update(zip([pieces[i] for i in np.concatenate(order)], range(known, known + len(pieces))))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])
        self.ids = np.concatenate([self.ids, *ids])

    def chunks(self, text: str) -> list[str]:
        """Cut a text where a piece begins with a space, much faster than the split pattern does.

        No piece reaches over a single space from the left, so the stretches
        between spaces can be encoded apart. Each stands for itself after a
        space; a string that begins with a space stands for what follows it.
        Where white space precedes a space, the pieces themselves are returned.
        """
        if self.doubtful(text):
            return [" " + piece for piece in self.split.findall(text)]
        out = text.split(" ")
        out[0] = " " + out[0]
        return out

    def learn_chunks(self, chunks: list[str]) -> None:
        """Encode chunks that are not known yet, from their pieces."""
        pieces = [self.split.findall(chunk[1:] if chunk[:1] == " " else " " + chunk) for chunk in chunks]
        if new := set().union(*pieces).difference(self.index):
            self.learn(sorted(new))
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(pieces)), np.int64)
        ids, sizes = gather(self.ids, self.ends, at)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, pieces)])]
        self.chunk_index.update(zip(chunks, range(len(self.chunk_index), len(self.chunk_index) + len(chunks))))
        self.chunk_ends = np.concatenate([self.chunk_ends, self.chunk_ends[-1] + ends[1:]])
        self.chunk_ids = np.concatenate([self.chunk_ids, ids])

    def encode(self, column: pa.Array) -> pa.Array:
        """Token ids of each text, as lists."""
        if len(self.chunk_index) > REMEMBERED:
            self.forget()
        chunks = [self.chunks(text or "") for text in column.to_pylist()]
        if new := set().union(*chunks).difference(self.chunk_index):
            self.learn_chunks(list(new))
        at = np.fromiter(map(self.chunk_index.__getitem__, chain.from_iterable(chunks)), np.int64)
        ids, sizes = gather(self.chunk_ids, self.chunk_ends, at)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, chunks)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


class Decoding:
    """Bytes of each token of a vocabulary file."""

    def __init__(self, path: str):
        tokens = {rank: token for token, rank in read_ranks(path).items()}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_ends = np.cumsum([0, *map(len, ordered)])
        self.token_bytes = np.frombuffer(b"".join(ordered), np.uint8)

    def decode(self, column: pa.Array) -> pa.Array:
        """Bytes of each list of token ids; a null is an empty list."""
        lists = column.fill_null([]) if column.null_count else column
        data, sizes = gather(self.token_bytes, self.token_ends, np.asarray(lists.flatten(), np.int64))
        counts = np.asarray(pa.compute.list_value_length(lists), np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *counts])].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def gather(values: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[ends[i]:ends[i + 1]]`` for each ``i`` of ``at``; also their lengths."""
    sizes = ends[at + 1] - ends[at]
    shift = ends[at] - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes


@lru_cache(maxsize=2)
def encoding(name: str) -> Encoding:
    """The encoding of a vocabulary file that was sent to the executors, read once per worker."""
    return Encoding(SparkFiles.get(name))


@lru_cache(maxsize=2)
def decoding(name: str) -> Decoding:
    """As ``encoding``, for the way back."""
    return Decoding(SparkFiles.get(name))


def forget_tables() -> None:
    """Give back what a vocabulary takes in a Python worker, which outlives its task and may serve other work next."""
    encoding.cache_clear()
    decoding.cache_clear()


def ship(df: DataFrame, ranks_path: str) -> str:
    """Send a vocabulary file to every executor; returns its name there."""
    df.sparkSession.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rpartition("/")[2]


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """Append the token ids of each whole text as ``out`` (array<int>).

    ``ranks_path`` is a rank file as the tiktoken library reads it. No special
    tokens are used. A null or empty text has an empty list. All rows and other
    columns stay; a column named like ``out`` is replaced.
    """
    name = ship(df, ranks_path)
    fields = T.StructType([T.StructField(out, T.ArrayType(T.IntegerType()))])
    return add_columns(df, text, fields, lambda column: [encoding(name).encode(column)], forget_tables)


def decode_tokens(df: DataFrame, ranks_path: str, tokens: str = "tokens", out: str = "decoded") -> DataFrame:
    """Append the bytes that each list of token ids stands for as ``out`` (binary); a null list gives no bytes."""
    name = ship(df, ranks_path)
    fields = T.StructType([T.StructField(out, T.BinaryType())])
    return add_columns(df, tokens, fields, lambda column: [decoding(name).decode(column)], forget_tables)


def round_trip(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "tokens", out: str = "decoded") -> DataFrame:
    """``encode_texts`` and ``decode_tokens`` in one pass over the rows, by one Python worker instead of two."""
    name = ship(df, ranks_path)
    fields = T.StructType([T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(out, T.BinaryType())])

    def compute(column: pa.Array) -> list[pa.Array]:
        tokens = encoding(name).encode(column)
        return [tokens, decoding(name).decode(tokens)]

    return add_columns(df, text, fields, compute, forget_tables)

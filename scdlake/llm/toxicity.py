"""Toxicity scores from a linear model over hashed word n-grams and skip-grams.

The model is a logistic regression trained online with the FTRL-proximal rule:
each coordinate has its own learning rate, and the L1 term keeps the weight of
a feature at zero until it has shown enough evidence. What is left is small
enough to broadcast whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scdlake.llm.words import add_columns, gram_hashes, mix, texts, word_hashes

#: Buckets of the feature hash.
BUCKETS = 1 << 20
#: Most labelled rows that the model is fitted on; of more, an even share is taken by a hash of the key.
TRAINING_ROWS = 10_000
#: Words are letters and digits here; everything else in ASCII separates them.
SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def features(text: bytes) -> np.ndarray:
    """Sorted buckets of a text's words, word pairs and pairs with one word between; bucket 0 is always there."""
    words = word_hashes(text.lower(), SEPARATOR)
    skips = mix(words[:-2] * np.uint64(3) + words[2:]) if len(words) > 2 else words[:0]
    grams = np.concatenate([words, gram_hashes(words, 2), skips])
    return np.unique(np.append(grams % np.uint64(BUCKETS), np.uint64(0)).astype(np.int32))


def probability(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_ftrl(
    rows: list[np.ndarray], labels: list[int], passes: int = 5,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal logistic regression over binary features; returns the buckets with a weight, and the weights."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(i):
        short = np.abs(z[i]) <= np.where(i == 0, 0, l1)
        return np.where(short, 0, -(z[i] - np.sign(z[i]) * l1 * (i != 0)) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(passes):
        for i, label in zip(rows, labels):
            w = weights(i)
            slope = probability(w.sum()) - label
            rate = (np.sqrt(n[i] + slope * slope) - np.sqrt(n[i])) / alpha
            z[i] += slope - rate * w
            n[i] += slope * slope
    every = np.arange(BUCKETS)
    w = weights(every)
    return every[w != 0], w[w != 0]


def train_toxicity(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    max_rows: int = TRAINING_ROWS,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on at most about ``max_rows`` labelled documents.

    Rows without a label or key are left out. Features are made where the texts
    are; one task learns from the bounded sample, in the order of a hash of the
    key, so reruns agree. Without labelled rows every score is one half.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    share = max_rows / max(1, known.count())
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000))
    chosen = known.where(place < int(1_000_000 * min(1.0, share))).withColumn("_place", F.xxhash64(F.lit(1), F.col(key)))
    rows = documents.select(F.col(key), F.col(text)).join(F.broadcast(chosen), key).select("_label", "_place", text)

    def feature_bytes(column: pa.Array) -> list[pa.Array]:
        return [pa.array([features(x).tobytes() for x in texts(column)], pa.binary())]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(batches).sort_values("_place") if (batches := list(batches)) else None
        if sample is not None and len(sample):
            found = [np.frombuffer(x, np.int32) for x in sample["_features"]]
            buckets, weights = fit_ftrl(found, sample["_label"].tolist())
            yield pd.DataFrame({"bucket": buckets, "weight": weights})

    made = add_columns(rows, text, T.StructType([T.StructField("_features", T.BinaryType())]), feature_bytes).drop(text)
    model = made.repartition(1).mapInPandas(learn, "bucket long, weight double").toPandas()
    return model["bucket"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)


def score_toxicity(df: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text", out: str = "score") -> DataFrame:
    """Append ``out``, the probability that the whole text is toxic; null and empty texts get the model's base rate."""
    sent = df.sparkSession.sparkContext.broadcast(model)
    dense: list[np.ndarray] = []

    def compute(column: pa.Array) -> list[pa.Array]:
        if not dense:
            weights = np.zeros(BUCKETS)
            weights[sent.value[0]] = sent.value[1]
            dense.append(weights)
        return [pa.array([float(probability(dense[0][features(x)].sum())) for x in texts(column)], pa.float64())]

    return add_columns(df, text, T.StructType([T.StructField(out, T.DoubleType())]), compute)

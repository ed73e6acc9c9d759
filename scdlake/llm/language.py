"""Language of documents by fusing several kinds of evidence.

Bayes' rule adds up the logarithms of: how likely the text's character triples
are in each language, how far a declared markup language or an address suffix
can be trusted, and how the languages of a host's other documents are spread.
Hosts with few documents lean on their domain, and domains on the corpus.

All other languages compete as one more class. Its triples are those of all
known languages together and of any text at all: a text of one language fits its
own language better, a text of an unknown one fits none as well as this mixture.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scdlake.llm.words import add_columns, mix, texts

#: Buckets for character triples.
BUCKETS = 1 << 13
#: Neighbouring triples overlap, so a long text counts as this many independent ones at most.
MOST_TRIPLES = 60
#: Chance that a declared language, or the language of an address suffix, is right.
DECLARED_TRUST, SUFFIX_TRUST = 0.9, 0.7
#: Documents that a host (or domain) needs before its own languages weigh as much as its parent's.
PRIOR_WEIGHT = 20.0
#: Least probability of the likeliest language of an accepted document.
LEAST_CONFIDENCE = 0.5
#: The class of all languages but the listed ones, and the part of its triples that are spread evenly.
OTHER, EVEN_PART = "other", 0.1
#: Triples of a stretch of text that may be in a listed language of its own.
STRETCH = 200
#: Languages that an address suffix suggests.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "uk": "en", "us": "en", "au": "en"}


def triples(text: bytes) -> np.ndarray:
    """Buckets of each run of three bytes that begins inside a word of letters; digits and ASCII marks count as spaces."""
    data = np.frombuffer(b" %b " % text.lower(), np.uint8).astype(np.uint64)
    data[(data < 97) | ((data > 122) & (data < 128))] = 32
    runs = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
    return (mix(runs[data[1:-1] != 32]) % np.uint64(BUCKETS)).astype(np.int64)


def triple_counts(df: DataFrame, languages: list[str], text: str, language: str) -> DataFrame:
    """Rows of language and bucket with the number of triples over all documents declared to be in a language."""
    schema = "language int, bucket int, n long"

    def count(batches):
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for body, name in zip(texts(batch.column(0)), batch.column(1).to_pylist()):
                total[languages.index(name)] += np.bincount(triples(body), minlength=BUCKETS)
        which, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(which, pa.int32()), pa.array(bucket, pa.int32()), pa.array(total[which, bucket])],
            ["language", "bucket", "n"])

    rows = df.where(F.col(language).isin(languages)).select(F.col(text), F.col(language))
    return rows.mapInArrow(count, schema).groupBy("language", "bucket").agg(F.sum("n").alias("n"))


def fit_triples(df: DataFrame, classes: list[str], text: str, language: str) -> np.ndarray:
    """Log-probability of each bucket in each class, ``OTHER`` last; the table's size is fixed, whatever the corpus.

    A class without documents is as likely as the mixture, so it wins no text by triples alone.
    """
    counts = triple_counts(df, classes, text, language).toPandas()
    table = np.full((BUCKETS, len(classes)), 0.5)
    table[counts["bucket"], counts["language"]] += counts["n"]
    table /= table.sum(axis=0)
    taught = np.isin(np.arange(len(classes)), counts["language"])
    mixture = np.full(BUCKETS, 1 / BUCKETS)
    if taught.any():
        mixture = EVEN_PART * mixture + (1 - EVEN_PART) * table[:, taught].mean(axis=1)
    taught[-1] = False
    table[:, ~taught] = mixture[:, None]
    return np.log(table)


def declared_class(value: Column, languages: list[str]) -> Column:
    """The listed language that a declaration begins with, ``OTHER`` for another two-letter code, else null."""
    told = F.lower(F.trim(value))
    code = F.substring(told, 1, 2)
    return F.when(code.isin(languages), code).when(told.rlike("^(?!un|xx)[a-z]{2}([-_]|$)"), OTHER)


def trusted(value: Column, languages: list[str], trust: float) -> Column:
    """Log-likelihood per language of a statement that is right with chance ``trust``; zero where it says nothing."""
    rest = math.log((1 - trust) / max(1, len(languages) - 1))
    told = F.array(*[F.when(value == x, math.log(trust)).otherwise(rest) for x in languages])
    return F.when(value.isin(languages), told).otherwise(F.array(*[F.lit(0.0)] * len(languages)))


def shares(rows: DataFrame, keys: list[str], languages: list[str], parent: Column) -> DataFrame:
    """Smoothed share of each declared language by ``keys``, as ``_prior``; ``parent`` holds what few rows lean on."""
    total = sum((F.col(f"_n{i}") for i in range(len(languages))), F.lit(0))
    prior = [(F.col(f"_n{i}") + PRIOR_WEIGHT * parent[i]) / (total + PRIOR_WEIGHT) for i in range(len(languages))]
    return rows.select(*keys, F.array(*prior).alias("_prior"))


def host_priors(df: DataFrame, languages: list[str], language: str, host: str) -> DataFrame:
    """One row per host: the spread of declared languages, smoothed by its domain's and the corpus's."""
    told = F.lower(F.col(language))
    domain = F.coalesce(F.regexp_extract("_host", r"([^.]+\.[^.]+)$", 1), F.lit(""))
    counts = df.select(F.col(host).alias("_host"), told.alias("_told")).where("_host is not null").groupBy("_host").agg(
        *[F.count_if(F.col("_told") == x).alias(f"_n{i}") for i, x in enumerate(languages)]
    ).withColumn("_domain", domain)
    sums = [F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(languages))]
    by_domain = counts.groupBy("_domain").agg(*sums)
    even = F.array(*[F.lit(1 / len(languages))] * len(languages))
    corpus = shares(by_domain.agg(*[F.coalesce(s, F.lit(0)).alias(f"_n{i}") for i, s in enumerate(sums)]), [], languages, even)
    domains = shares(by_domain.crossJoin(F.broadcast(corpus.withColumnRenamed("_prior", "_parent"))),
                     ["_domain"], languages, F.col("_parent")).withColumnRenamed("_prior", "_parent")
    return shares(counts.join(domains, "_domain"), ["_host"], languages, F.col("_parent"))


def identify_languages(
    df: DataFrame, languages: list[str], text: str = "text", declared: str = "lang",
    host: str | None = None, suffix: str | None = None,
) -> DataFrame:
    """Append ``language``, ``confidence`` (0 to 1) and ``accepted`` to every row.

    ``language`` is the likeliest of ``languages`` and ``confidence`` its
    probability, with all other languages in the running. So a text in none of
    ``languages`` is not accepted; one that changes between them may be.
    ``declared`` names the column with the declared markup language, ``host``
    and ``suffix`` those with the address's host and last label; nulls and
    unknown values there say nothing. All documents with a declared language
    teach the text model, those declared in another language too. A text without letters, null or empty ones too, has
    no language: it is null, with confidence 0, and not accepted.
    """
    classes = [*languages, OTHER]
    told = df.withColumn("_told", declared_class(F.col(declared), languages))
    sent = df.sparkSession.sparkContext.broadcast(fit_triples(told, classes, text, "_told"))

    def compute(column: pa.Array) -> list[pa.Array]:
        out = []
        for body in texts(column):
            found = triples(body)
            weight = min(len(found), MOST_TRIPLES) / max(1, len(found))
            if not len(found):
                out.append(None)
                continue
            parts = np.add.reduceat(sent.value[found], np.arange(0, len(found), STRETCH))
            total = parts.sum(axis=0)
            # Other languages have to beat the best listed one of each stretch, not one for the whole text.
            total[-1] += total[:-1].max() - parts[:, :-1].max(axis=1).sum()
            out.append((total * weight).tolist())
        return [pa.array(out, pa.list_(pa.float64()))]

    read = add_columns(told, text, T.StructType([T.StructField("_text", T.ArrayType(T.DoubleType()))]), compute)
    evidence = [F.col("_text"), trusted(F.col("_told"), classes, DECLARED_TRUST)]
    if suffix:
        named = F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair])
        evidence.append(trusted(named[F.lower(F.col(suffix))], classes, SUFFIX_TRUST))
    if host:
        read = read.withColumn("_host", F.col(host)).join(host_priors(told, classes, "_told", host), "_host", "left")
        # That a host declares no other language is no evidence against one: many pages declare the wrong language.
        least = lambda i: F.when(i == len(languages), 1 / len(classes)).otherwise(0.0)
        evidence.append(F.coalesce(
            F.transform("_prior", lambda x, i: F.log(F.greatest(x, least(i)))), F.array(*[F.lit(0.0)] * len(classes))))
    ranked = F.array(*[
        F.struct(sum((e[i] for e in evidence[1:]), evidence[0][i]).alias("log"), F.lit(x).alias("language"))
        for i, x in enumerate(classes)])
    best = F.array_max(F.slice("_ranked", 1, len(languages)))
    scored = read.withColumn("_ranked", F.when(F.col("_text").isNotNull(), ranked)).withColumn("_best", best).withColumns({
        "language": F.col("_best.language"),
        "confidence": F.coalesce(
            1 / F.aggregate("_ranked", F.lit(0.0), lambda s, x: s + F.exp(x["log"] - F.col("_best.log"))), F.lit(0.0)),
    })
    own = {"_told", "_text", "_host", "_prior", "_ranked", "_best"}
    ahead = F.coalesce(F.col("_best.log") > F.element_at("_ranked", -1)["log"], F.lit(False))
    return scored.withColumn("accepted", (F.col("confidence") >= LEAST_CONFIDENCE) & ahead).select(
        *[f"`{c}`" for c in df.columns if c.lower() not in ("language", "confidence", "accepted") and c not in own],
        "language", "confidence", "accepted")

"""Pipeline that turns the documents of a crawl into token lists for training.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the
last return the columns of ``docs``. ``run`` applies them in order to the table
``documents`` in a folder, storing what each keeps before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdlake.llm import bpe, credentials, language, mixing, near_duplicates
from scdlake.llm.queries import LANGUAGES, table, vocabulary
from scdlake.session import scratch_path


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, ``_row``, stored so that every later read finds the same keys.

    ``doc_id`` cannot tell rows apart where it is null or repeated.
    """
    path = scratch_path(spark, "rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def accepted_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages trained on; texts without letters and doubtful ones go."""
    return language.identify_languages(docs, LANGUAGES, host="source").where("accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or any if none has an id.

    Rows that repeat an id are compared by their texts like all others.
    """
    rows = with_row_keys(spark, docs)
    groups = near_duplicates.group_near_duplicates(rows, key="_row", words=5, percent=80).select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` counted anew."""
    clean = credentials.redact_secrets(docs, vocabulary())
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, to the nearest whole number; those without words stay once."""
    rows = with_row_keys(spark, docs)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    copies = mixing.mix_sources(rows, key="_row", shuffle=("doc_id", "text")).select(
        "_row", F.explode(F.array_repeat(F.lit(0), times)).alias("_copy"))
    return rows.join(copies, "_row").select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and whether they decode to the same text."""
    coded = bpe.round_trip(docs.select("doc_id", "lang", "source", "text"), vocabulary())
    whole = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "tokens", F.size("tokens").alias("n_tokens"), whole.alias("decodes"))


STAGES = [
    ("language ID", accepted_languages),
    ("near-duplicate removal", one_of_each_group),
    ("secret scan", without_secrets),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is a Parquet table in the shared folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Jobs that apply the corpus operators to the tables in a folder.

Each takes ``(spark, root)``, where ``root`` holds the Parquet tables
``documents``, ``labels`` and ``pages``, and returns one row per document or
page of the whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdlake.llm import (
    ball_kmeans, bpe, credentials, fill_in_middle, language, mixing, near_duplicates, passages, quality, spotsigs, toxicity,
    url_rules, warc,
)
from scdlake.operators.joins import broadcast_if_small
from scdlake.session import scratch_path, stage

LANGUAGES = ["en", "de", "fr", "es"]
#: Sections of the crawl that are allowed or blocked as a whole.
SECTIONS = [
    url_rules.Rule("org/", "allow"), url_rules.Rule("example.org/es/", "block"), url_rules.Rule("example.org/en/1", "block"),
    url_rules.Rule("com/fr/", "allow"), url_rules.Rule("com/de/", "block"),
]
#: Words in the names of hosts that sell or advertise; they decide where no section does.
SELLERS = [url_rules.Rule(f"*{word}*", "block") for word in ("ads", "adult", "bets", "casino", "pills")]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that are not held out."""
    documents, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train_toxicity(documents, labels.where(~held_out))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by known form, and all spans."""
    found = credentials.find_secrets(table(spark, root, "documents").select("doc_id", "text"), vocabulary())
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    return quality.judge_quality(documents, table(spark, root, "labels")).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "anomaly")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document from its text, its declared language and those of its source."""
    documents = table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return language.identify_languages(documents, LANGUAGES, host="source").select(
        "doc_id", "language", "confidence", "accepted")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page from its visible text, markup language and address."""
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    pages = table(spark, root, "pages").select(
        "page_id", host.alias("host"), F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z-]+)", 1).alias("declared"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ").alias("body"))
    return language.identify_languages(pages, LANGUAGES, "body", "declared", "host", "suffix").select(
        "page_id", "language", "confidence", "accepted")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text decoded from them."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    return bpe.round_trip(documents, vocabulary()).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that a mix of the sources by weight takes."""
    return mixing.mix_sources(table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL by the section of the crawl that holds it, else by its host's name."""
    judged = url_rules.judge_urls(table(spark, root, "pages").select("page_id", "url"), SECTIONS + SELLERS)
    section = F.when(~F.col("rule").startswith("*"), F.col("rule"))
    return judged.select("page_id", "host", "path", section.alias("rule"), "verdict")


def fingerprint_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and class of every document, and how much of the fingerprint survives when half the text is replaced.

    The replacement comes from the next document, whose own likeness shows what
    unrelated texts share. Documents with similar fingerprints have the same
    class, named by its smallest id.
    """
    documents = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "signatures", spotsigs.signatures(F.col("text")))
    classes = broadcast_if_small(stage(spotsigs.similarity_classes(documents), "classes"))
    paired = spotsigs.with_next(documents, "doc_id", ["text"], near=("signatures",))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - int(length(text) div 2))"), F.left(F.col("_next.text"), half))
    rows = paired.select(
        "doc_id", "text", edited.alias("edited"), F.col("signatures").alias("own_set"),
        F.coalesce("_next.signatures", spotsigs.signatures(F.col("_next.text"))).alias("next_set")
    ).withColumn("edited_set", spotsigs.signatures(F.col("edited")))
    found = rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        spotsigs.written(F.col("own_set")).alias("fingerprint"), spotsigs.written(F.col("edited_set")).alias("edited_fingerprint"),
        spotsigs.likeness(F.col("own_set"), F.col("edited_set")).alias("near_edited"),
        spotsigs.likeness(F.col("own_set"), F.col("next_set")).alias("near_next"), spotsigs.identity(F.col("own_set")).alias("set"))
    return found.join(classes, "set", "left").withColumn("class_id", F.coalesce("class_id", "doc_id")).drop("set")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document, compared by pairs of words."""
    return near_duplicates.group_near_duplicates(table(spark, root, "documents"), words=2, percent=80)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat 50 words or more of an earlier one, and a digest of the others."""
    cleaned = passages.remove_repeated_passages(table(spark, root, "documents"), window=50)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and which page holds the payload."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), path)
    number = lambda text, pattern: F.regexp_extract(text, pattern, 1).try_cast("long")
    return warc.assemble_captures(warc.read_records(spark, path)).select(
        number("metadata", r"^key: (-?\d+)").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), number(F.col("response.refers_to"), r":(-?\d+):").alias("refers_to"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte code of every embedding, its error and that of its label, and a digest of the codebooks."""
    coded, books = ball_kmeans.compress_vectors(table(spark, root, "embeddings"))
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def middles_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, root, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

"""Web archives (WARC 1.1): pages written as transactions, and transactions read back as one row each.

A transaction is a request, the response to it and metadata about both. Each is
a record of its own, and request and metadata name the response that they are
concurrent to. A payload that another record holds already is not stored again;
a revisit record refers to the other one.

Archives are text files for Spark: a record ends with two line breaks, and the
next one begins with its version, so the readers and writers of the file system
do the work and large archives are read in parts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scdlake.operators.joins import broadcast_if_small
from scdlake.session import pin, scratch_path

LINE = "\r\n"
#: What parts two records for the reader; the version number follows. Its first character must not occur in it again:
#: where a buffer ends, the reader does not go back to a match that began inside another one, and would join two records.
BREAK = "\nWARC/"
#: Shortest payload, in bytes, that is worth a reference instead of a copy.
SHORTEST = 1000


def record(kind: str, name: Column, headers: dict[str, Column | str], block: Column) -> Column:
    """Text of a record without its last line break; headers that are null are left out."""
    fields = {"WARC-Type": F.lit(kind), "WARC-Record-ID": name, **headers, "Content-Length": F.octet_length(block)}
    lines = [F.coalesce(F.concat(F.lit(f"{field}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit(LINE)), F.lit(""))
             for field, value in fields.items()]
    return F.concat(F.lit("WARC/1.1" + LINE), *lines, F.lit(LINE), block, F.lit(LINE))


def repeated_payloads(pages: DataFrame, shortest: int) -> DataFrame:
    """``id`` and ``digest`` of the pages whose payload a page with a larger id holds too; ``first`` is the largest such id."""
    long = pages.where(F.octet_length("payload") >= shortest).select("id", F.unhex(F.sha1(F.col("payload").cast("binary"))).alias("digest"))
    shared = long.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return long.join(shared, "digest").where(~F.col("id").eqNullSafe(F.col("first"))).select(
        F.struct("id", "digest").alias("copy"), "first").distinct()


def write_archives(
    df: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", time: Column | None = None,
    shortest: int = SHORTEST,
) -> None:
    """Write each row as a request, a response or revisit, and a metadata record, into compressed archives below ``path``.

    Of the rows with one payload of at least ``shortest`` bytes, those with the
    largest key are responses and the others revisit them; rows with a shorter
    payload are all responses. A null payload is an empty one. White space in
    an address is escaped; a null address is left out. ``time`` is when the page
    was fetched, by default now. Records are named after the key: rows that
    repeat a key, or have none, share their names.
    """
    pages = df.select(F.col(key).cast("long").alias("id"), F.regexp_replace(url, r"\s", "%20").alias("url"),
                      F.coalesce(F.col(payload), F.lit("")).alias("payload"), (F.current_timestamp() if time is None else time).alias("time"))
    copies = broadcast_if_small(pin(repeated_payloads(pages, shortest)), 1 << 19)
    digest = F.sha1(F.col("payload").cast("binary"))
    placed = pages.withColumn("digest", digest).withColumn("copy", F.struct("id", F.unhex("digest").alias("digest"))).join(copies, "copy", "left")

    name = lambda kind, id: F.concat(F.lit("<urn:page:"), F.coalesce(id.cast("string"), F.lit("")), F.lit(f":{kind}>"))
    own = name("response", F.col("id"))
    common = {"WARC-Date": F.date_format(F.to_utc_timestamp("time", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": F.col("url")}
    http = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                      F.octet_length("payload").cast("string"), F.lit(LINE + LINE))
    host = F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit(""))
    target = F.coalesce(F.regexp_extract("url", r"://[^/?#]*([^#]*)", 1), F.lit(""))
    asked = F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)),
                     F.lit(f" HTTP/1.1{LINE}Host: "), host, F.lit(LINE + LINE))
    known = F.coalesce(F.concat(F.lit("key: "), F.col("id").cast("string"), F.lit(LINE)), F.lit(""))
    response = F.when(F.col("first").isNull(), record("response", own, common | http, F.concat(answer, "payload"))).otherwise(
        record("revisit", own, common | http | {
            "WARC-Refers-To": name("response", F.col("first")),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, answer))
    records = F.array(
        record("request", name("request", F.col("id")), common | {
            "WARC-Concurrent-To": own, "Content-Type": "application/http; msgtype=request"}, asked),
        response,
        record("metadata", name("metadata", F.col("id")), common | {
            "WARC-Concurrent-To": own, "Content-Type": "application/warc-fields"}, known))
    placed.select(F.explode(records).alias("value")).write.option("lineSep", LINE).option("compression", "gzip").text(path)


def header(name: str, lines: str = "head") -> Column:
    """Value of a header, null where it is missing."""
    return F.nullif(F.regexp_extract(lines, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def after_head(text: str, head: str) -> Column:
    """Bytes after the empty line that ends the head."""
    return F.substring(F.col(text).cast("binary"), F.octet_length(head) + 5, 2**31 - 1)


def with_size(pieces: DataFrame) -> DataFrame:
    """Add the ``head`` of the record that begins a piece, the ``bytes`` of the piece and those the record needs."""
    read = pieces.withColumn("head", F.substring_index("value", LINE + LINE, 1))
    return read.withColumns({
        "bytes": F.octet_length("value").cast("long"),
        "needs": F.octet_length("head") + 4 + F.coalesce(header("Content-Length").cast("long"), F.lit(0))})


def belongs_to(pieces: pd.DataFrame) -> pd.DataFrame:
    """For the pieces of one archive, the place of the piece that begins their record."""
    pieces = pieces.sort_values(["block", "at"])
    begins, open_, missing = [], None, 0
    for place, size, needs in zip(zip(pieces["block"], pieces["at"]), pieces["bytes"], pieces["needs"]):
        if missing > 0:
            missing -= size + len(BREAK)
        else:
            open_, missing = place, needs - size
        begins.append(open_)
    return pieces[["file", "block", "at"]].assign(first_block=[b for b, _ in begins], first_at=[a for _, a in begins])


def whole_records(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """Pieces put together again where a payload holds the text that parts records.

    Such a record is shorter than it says. Only archives that have one are
    looked at; their pieces are followed in order, by their sizes alone.
    """
    short = pieces.where("bytes < needs").select("file").distinct()
    path = scratch_path(spark, "cut-records")
    pieces.join(broadcast_if_small(pin(short)), "file").select("file", "block", "at", "value", "bytes", "needs").write.parquet(path)
    cut = spark.read.parquet(path)
    if cut.isEmpty():
        return pieces.select("value")
    places = cut.select("file", "block", "at", "bytes", "needs").groupBy("file").applyInPandas(
        belongs_to, "file string, block long, at long, first_block long, first_at long")
    joined = cut.join(places, ["file", "block", "at"]).groupBy("file", "first_block", "first_at").agg(
        F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("pieces"))
    return pieces.join(broadcast_if_small(short), "file", "left_anti").select("value").union(
        joined.select(F.array_join("pieces.value", BREAK)))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives below ``path``: their headers, and their ``block`` as bytes.

    A record that is cut off at the end of its archive has what is left of it.
    """
    pieces = with_size(spark.read.option("lineSep", BREAK).text(path).select(
        F.when(F.startswith("value", F.lit("WARC/")), F.substring("value", 6, 2**31 - 1)).otherwise(F.col("value")).alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")))
    whole = with_size(whole_records(spark, pieces)).where(header("WARC-Type").isNotNull())
    size = (F.col("needs") - F.octet_length("head") - 4).cast("int")
    return whole.select(
        F.lower(header("WARC-Type")).alias("type"), header("WARC-Record-ID").alias("record_id"),
        header("WARC-Concurrent-To").alias("concurrent_to"), header("WARC-Refers-To").alias("refers_to"),
        header("WARC-Target-URI").alias("url"), header("WARC-Date").alias("date"), header("WARC-Payload-Digest").alias("digest"),
        F.substring(after_head("value", "head"), F.lit(1), size).alias("block"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each response, revisit or resource record, with its request and its metadata.

    ``response`` has the record's headers, its ``payload`` (null for a revisit)
    with ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1 of the full
    payload, of a revisit as its headers state them). ``request`` is the text of
    the request, ``metadata`` that of the metadata record; they are null where
    none names the response as concurrent. Of several, one is taken.
    """
    transaction = F.coalesce("concurrent_to", "record_id").alias("transaction")
    text = F.col("block").cast("string")
    beside = records.where(F.col("type").isin("request", "metadata")).groupBy(transaction).agg(
        F.max(F.when(F.col("type") == "request", text)).alias("request"), F.max(F.when(F.col("type") == "metadata", text)).alias("metadata"))
    main = records.where(F.col("type").isin("response", "revisit", "resource")).withColumn(
        "http", F.when(F.col("type") != "resource", F.substring_index(text, LINE + LINE, 1)))
    stored = F.when(F.col("type") == "response", after_head("block", "http")).when(F.col("type") == "resource", F.col("block"))
    read = main.select(
        transaction, "type", "record_id", "refers_to", "url", "date", stored.alias("payload"),
        F.coalesce(F.octet_length(stored), header("Content-Length", "http")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1(stored), F.regexp_replace("digest", "(?i)^sha1:", "")).alias("payload_digest"))
    fields = ("type", "record_id", "refers_to", "url", "date", "payload", "payload_bytes", "payload_digest")
    return read.join(beside, "transaction", "left").select("transaction", F.struct(*fields).alias("response"), "request", "metadata")

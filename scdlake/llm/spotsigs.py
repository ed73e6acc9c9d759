"""Document fingerprints from the content words that follow common words.

Common words are frequent in prose and rare in menus and lists. Wherever one or
more of them stand, the next two content words make a signature; the set of
signatures tells documents apart and changes little with small edits. All steps
are built-in functions.

Documents with similar sets form a class. Any two similar sets share one of
their rarest signatures, so documents meet only there, and only with sets of
about their own size. A parity sketch of each set then shows most pairs to be
too different, before whole sets are compared.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scdlake.llm.components import contracted
from scdlake.llm.near_duplicates import bodies_of, candidate_pairs, place_in_blocks, shared_buckets, split_buckets
from scdlake.operators.joins import broadcast_if_small
from scdlake.session import stage

#: Frequent words of English, German, French and Spanish.
COMMON = (
    "the of and to in is that it for was on are as with by be this from or an at have not "
    "der die das und zu den von mit ist im dem nicht ein eine für auf des sich "
    "le la les et en un une du que dans pour est sur qui au pas "
    "el los y por con para las no se del una como"
).split()
_SPACE, _WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D\x01]"
_ANCHOR = rf"(?<!{_WORD})(?:{'|'.join(COMMON)})[.,;:!?]*+(?!{_WORD})"
_CHAIN = rf"\x01(?=({_WORD}+(?:{_SPACE}+\x01?{_WORD}+)?))"
#: Rows of neighbouring ids that are put in order together.
ID_RUN = 1 << 10
#: Counters that tell rare signatures from frequent ones, whatever the size of the corpus.
COUNTERS = 1 << 16
#: 64-bit words of a set's sketch.
SKETCH_WORDS = 4


def signatures(text: Column) -> Column:
    """Distinct signature hashes of a whole text, sorted.

    The text's beginning counts as a common word, so every text with a content
    word has a signature. A text of common words alone has its own hash; an
    empty or null text has none.
    """
    marked = F.concat(F.lit("\x01"), F.regexp_replace(F.lower(F.replace(text, F.lit("\x01"), F.lit(" "))), _ANCHOR, "\x01"))
    marked = F.regexp_replace(marked, r"\x01[\x01\x20\x09-\x0D]*+", "\x01")
    chains = F.regexp_extract_all(marked, F.lit(_CHAIN), 1)
    found = F.array_sort(F.array_distinct(F.transform(chains, lambda x: F.hash(x))))
    own = F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(text)))
    # As the variable of a function, what was found is calculated once for both uses.
    return F.transform(F.array(found), lambda x: F.when(F.size(x) > 0, x).otherwise(own))[0]


def written(signatures: Column) -> Column:
    """A signature set as text, eight hexadecimal digits for each signature in ascending order."""
    digits = lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
    return F.array_join(F.array_sort(F.transform(signatures, digits)), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike, an empty and another are not."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def with_next(df: DataFrame, key: str, columns: list[str], near: tuple[str, ...] = ()) -> DataFrame:
    """Append ``_next``, a struct of ``columns`` from the row with the next larger key; the last row gets the first's.

    Rows are ordered within runs of neighbouring keys. The last row of a run
    looks at the first row of the next run that has rows. Columns named in
    ``near`` are null there: this spares making them for that search.
    """
    rows = df.withColumn("_run", F.floor(F.col(key) / ID_RUN))
    firsts = rows.groupBy("_run").agg(F.min_by(F.struct(*columns), key).alias("_first"))
    order = Window.orderBy("_run")
    after = firsts.select("_run").withColumn("_after", F.coalesce(
        F.lead("_run").over(order), F.min("_run").over(Window.partitionBy())))
    after = after.join(firsts.withColumnsRenamed({"_run": "_after"}), "_after").select("_run", "_first")
    in_run = Window.partitionBy("_run").orderBy(key)
    leads = {f"_lead_{c}": F.lead(c).over(in_run) for c in (*columns, *near)}
    ordered = rows.withColumns({"_more": F.lead(F.lit(True)).over(in_run), **leads})
    first = [F.col("_first")[c].alias(c) for c in columns] + [F.lit(None).cast(df.schema[c].dataType).alias(c) for c in near]
    return ordered.join(after, "_run", "left").withColumn("_next", F.when(
        F.col("_more"), F.struct(*[F.col(f"_lead_{c}").alias(c) for c in (*columns, *near)])).otherwise(F.struct(*first))
    ).drop("_run", "_first", "_more", *leads)


def identity(signatures: Column) -> Column:
    """96 bits that stand for a signature set."""
    return F.struct(F.xxhash64(signatures).alias("high"), F.hash(signatures).alias("low"))


def rarest(sets: DataFrame, percent: int) -> Column:
    """The signatures of ``set`` of which two sets of ``percent`` % similarity share one at least.

    Signatures are counted in ``COUNTERS`` counters, so a frequent one comes late
    in the order; any order that all sets have in common gives whole results.
    """
    counter = lambda s: F.pmod(s, F.lit(COUNTERS))
    counts = dict(sets.select(F.explode(F.transform("set", counter)).alias("c")).groupBy("c").count().collect())
    often = F.from_json(F.lit(json.dumps([counts.get(i, 0) for i in range(COUNTERS)])), "array<bigint>")
    ranked = F.array_sort(F.transform("set", lambda s: F.struct(F.get(often, counter(s)).alias("often"), s.alias("signature"))))
    return F.slice(ranked, 1, F.floor(F.size("set") * (100 - percent) / 100).cast("int") + 1)["signature"]


def sketch(signatures: Column) -> Column:
    """Parities of the signatures by hash: two sketches differ in no more bits than the sets in signatures."""
    def word(i: int) -> Column:
        chosen = F.filter(signatures, lambda s: F.pmod(s, F.lit(SKETCH_WORDS)) == i)
        bit = lambda s: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(s, 8), F.lit(64)))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda bits, s: bits.bitwiseXOR(bit(s)))

    return F.struct(F.size(signatures).alias("n"), *[word(i).alias(f"w{i}") for i in range(SKETCH_WORDS)])


def may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two sketches leave it open that their sets have ``percent`` % similarity."""
    bits = sum((F.bit_count(a[f"w{i}"].bitwiseXOR(b[f"w{i}"])) for i in range(SKETCH_WORDS)), F.lit(0))
    return (100 + percent) * F.greatest(bits, F.abs(a["n"] - b["n"])) <= (100 - percent) * (a["n"] + b["n"])


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose documents ``a`` and ``b`` have ``percent`` % of their signatures in common."""
    a, b = (sets.select(F.col("doc").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(a, "a").join(b, "b").where(
        100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).drop("set_a", "set_b")


def similarity_classes(df: DataFrame, percent: int = 80, key: str = "doc_id", signatures: str = "signatures") -> DataFrame:
    """Classes of documents that a chain of similar signature sets connects.

    Returns ``set`` (the ``identity`` of a signature set) and ``class_id`` (the
    smallest key of the class) for each set that several rows have or that is
    similar to another. All other rows are alone in their class, as are rows
    without signatures. A row without a key belongs to the class of rows with an
    equal set, and links no others. Rows that repeat a key are in one class if
    each of their sets is listed.

    In a large bucket documents are compared with a central one first. Those
    that this leaves apart are compared with the whole bucket, in blocks.
    """
    rows = stage(df.select(F.col(key).cast("long").alias("doc"), F.col(signatures).alias("set")), "signatures").where(F.size("set") > 0)
    equal = rows.groupBy(identity(F.col("set")).alias("id")).agg(F.min("doc").alias("first"), F.count("*").alias("n"))
    copied = broadcast_if_small(stage(equal.where("n > 1"), "copies"))
    sets = rows.withColumn("id", identity(F.col("set"))).join(copied, "id", "left").where(
        "doc is not null and (n is null or doc = first)").select("doc", "set")
    # A little wider than the similarity allows, so that rounding parts no two sets by more than one step.
    part = F.floor(F.log(F.size("set")) / (-1.001 * math.log(percent / 100)))
    met = shared_buckets(sets.select("doc", part.alias("part"), F.explode(rarest(sets, percent)).alias("bucket")))
    by_size = F.explode(F.array("part", F.col("part") + 1))
    shared = shared_buckets(met.select("doc", "bucket", by_size.alias("part")).select("doc", F.xxhash64("bucket", "part").alias("bucket")).distinct())
    sets = stage(bodies_of(sets, shared).withColumn("about", sketch(F.col("set"))), "sets")
    a, b = (sets.select(F.col("doc").alias(x), F.col("about").alias(f"about_{x}")) for x in "ab")
    open_ = may_be_similar(F.col("about_a"), F.col("about_b"), percent)
    pairs = stage(candidate_pairs(shared).join(a, "a").join(b, "b").where(open_).select("a", "b"), "pairs")
    groups = contracted(similar(pairs, sets, percent))

    apart = split_buckets(shared, groups).join(sets.select("doc", F.col("about.n").alias("n")), "doc")
    blocks = place_in_blocks(stage(apart, "blocks")).join(sets.select("doc", "about"), "doc")
    a, b = (blocks.where(side).select("bucket", "i", "j", F.col("doc").alias(x), F.col("group").alias(f"group_{x}"), F.col("about").alias(f"about_{x}"))
            for x, side in (("a", "asks"), ("b", "not asks")))
    across = a.join(b, ["bucket", "i", "j"]).where(open_ & (F.col("group_a") != F.col("group_b"))).select("a", "b", "group_a", "group_b").distinct()
    joined = contracted(similar(across, sets, percent).select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))

    whole = equal.join(groups.select(F.col("node").alias("first"), F.col("component").alias("group")), "first", "left")
    whole = whole.withColumn("part", F.coalesce("group", "first")).join(joined.withColumnRenamed("node", "part"), "part", "left")
    return whole.where("first is not null and (n > 1 or group is not null or component is not null)").select(
        F.col("id").alias("set"), F.coalesce("component", "part").alias("class_id"))

"""Data-quality operators over the event log and the landing zone.

They make bad input visible before history is rebuilt: rule violations,
repeated event ids, redeliveries, schema drift, late arrivals, near-duplicate
domains and small groups in the published table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scdlake import schemas
from scdlake.functions.events import folder_minute, minutes_crossed
from scdlake.operators.envelope import KIND_EVENT, events_to_log, line_kind
from scdlake.operators.joins import broadcast_if_small
from scdlake.session import stage

# ---------------------------------------------------------------------------
# Rules over user events of the log
# ---------------------------------------------------------------------------


def _rule_columns(log: DataFrame) -> DataFrame:
    p = F.from_json("payload", schemas.PAYLOAD)
    m = F.from_json("source_metadata", schemas.SOURCE_METADATA)
    sk = F.from_json("sort_keys", "array<string>")
    return log.select(
        "*",
        p.alias("_p"), m.alias("_m"),
        F.get(F.from_json("sort_keys", "array<bigint>"), 0).alias("_sk1"),
        F.get(F.from_json("sort_keys", "array<bigint>"), 1).alias("_sk2"),
        sk.alias("_sk"),
    )


def rules() -> dict[str, Column]:
    """Each rule as a predicate over ``_rule_columns`` (true = broken)."""
    is_deleted = F.col("_m.is_deleted").try_cast("boolean")
    change_type = F.col("_m.change_type")
    birthday = F.col("_p.birthday")
    email = F.col("_p.email")
    t = F.col("_m.cluster_time.t").try_cast("bigint")
    i = F.col("_m.cluster_time.i").try_cast("bigint")
    return {
        "no_source_ts": F.col("source_ts").isNull(),
        "no_id": F.col("_p._id").isNull(),
        "null_is_deleted": is_deleted.isNull(),
        "delete_mismatch": (is_deleted & ~change_type.eqNullSafe(F.lit("DELETE")))
        | (~is_deleted & change_type.eqNullSafe(F.lit("DELETE"))),
        "bad_birthday": birthday.isNotNull()
        & ~(birthday.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(birthday, "yyyy-MM-dd").isNotNull()),
        "bad_email": email.isNotNull() & ~email.rlike(r"(?U)\A[^@\s]+@[^@\s]+\z"),
        "bad_sort_keys": ~F.coalesce(F.col("sort_keys").rlike(r"^\[-?\d+,-?\d+\]$"), F.lit(False)),
        "cluster_mismatch": ~(t.eqNullSafe(F.col("_sk1")) & i.eqNullSafe(F.col("_sk2"))),
    }


@dataclass
class Validation:
    """Counts per rule and the offending rows, kept for inspection."""

    counts: DataFrame
    offenders: DataFrame


def validate(log: DataFrame, collection: str = "users", fail_on: tuple[str, ...] = ()) -> Validation:
    """Count user events breaking each rule.  ``offenders`` has one row per
    (event, broken rule).  Rules named in ``fail_on`` raise when broken
    (this runs the count); the others only report."""
    rows = _rule_columns(log.where(F.col("object") == F.lit(collection)))
    rs = rules()
    agg = rows.agg(*[F.count(F.when(F.coalesce(c, F.lit(False)), 1)).alias(n) for n, c in rs.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in rs)
    counts = agg.select(F.expr(f"stack({len(rs)}, {stack}) AS (rule, events)"))
    counts = counts.select("rule", F.col("events").cast("bigint").alias("events"))
    broken = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rs.items()]))
    offenders = rows.select(*schemas.LOG_COLUMNS, F.explode(broken).alias("rule"))
    if fail_on:
        hit = {r["rule"]: r["events"] for r in counts.where(F.col("rule").isin(list(fail_on))).collect()}
        bad = {k: v for k, v in hit.items() if v}
        if bad:
            raise ValueError(f"events break rules: {bad}")
    return Validation(counts, offenders)


# ---------------------------------------------------------------------------
# Event ids
# ---------------------------------------------------------------------------


def uuid_duplicates(log: DataFrame) -> DataFrame:
    """Event ids on more than one log row: copies, distinct reads and whether
    all copies are equal in every column."""
    whole = F.struct(*schemas.LOG_COLUMNS)
    per = log.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("read_ts").alias("distinct_reads"),
        F.count_distinct(whole).alias("_variants"),
    )
    return per.where(F.col("copies") > 1).select(
        "uuid", "copies", "distinct_reads", (F.col("_variants") == 1).alias("identical")
    )


def drop_redeliveries(log: DataFrame) -> DataFrame:
    """One row per event id - the earliest read (NULL reads last) - plus every
    row without an id.  Only ids are counted over the whole log; whole rows are
    compared where an id is repeated, by a partial ``min_by`` aggregate, so an id
    with many copies never gathers them in one task."""
    copies = log.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(F.count(F.lit(1)).alias("n"))
    repeated = broadcast_if_small(stage(copies.where("n > 1").select("uuid"), "repeated"))
    rank = F.struct(F.col("read_ts").isNull(), F.col("read_ts"))
    kept = log.join(repeated, "uuid", "left_semi").groupBy("uuid").agg(
        F.min_by(F.struct(*schemas.LOG_COLUMNS), rank).alias("r")
    ).select("r.*")
    return kept.unionByName(log.join(repeated, "uuid", "left_anti").select(*schemas.LOG_COLUMNS))


# ---------------------------------------------------------------------------
# Schema drift and update descriptions
# ---------------------------------------------------------------------------


def json_type(v: Column) -> Column:
    """JSON type name of a variant value."""
    s = F.schema_of_variant(v)
    return (
        F.when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def member_types(log: DataFrame, collection: str = "users") -> DataFrame:
    """Members of ``payload`` and of ``payload.address`` with their JSON
    types: ``member, json_type, rows, first_seen``."""
    rows = log.where(F.col("object") == F.lit(collection)).select(
        "source_ts", F.from_json("payload", "map<string,variant>").alias("m")
    )
    top = rows.select("source_ts", F.explode("m").alias("member", "v"))
    nested = top.where((F.col("member") == "address") & (json_type(F.col("v")) == "object")).select(
        "source_ts",
        F.explode(F.from_json(F.to_json(F.col("v")), "map<string,variant>")).alias("member", "v"),
    ).select("source_ts", F.concat(F.lit("address."), F.col("member")).alias("member"), "v")
    members = top.unionByName(nested).select("source_ts", "member", json_type(F.col("v")).alias("json_type"))
    return members.groupBy("member", "json_type").agg(
        F.count(F.lit(1)).alias("rows"), F.min("source_ts").alias("first_seen")
    )


def field_changes(log: DataFrame, collection: str = "users") -> DataFrame:
    """Names in ``update_description.updatedFields``: rows naming each and
    distinct document ids among them."""
    rows = log.where((F.col("object") == F.lit(collection)) & F.col("update_description").isNotNull())
    fields = F.from_json("update_description", "struct<updatedFields: map<string,string>>")
    named = rows.select(
        F.get_json_object("payload", "$._id").alias("_id"),
        F.explode(F.array_distinct(F.map_keys(fields["updatedFields"]))).alias("field"),
    )
    return named.groupBy("field").agg(F.count(F.lit(1)).alias("updates"), F.count_distinct("_id").alias("users"))


# ---------------------------------------------------------------------------
# Collections, lateness
# ---------------------------------------------------------------------------


def collection_counts(log: DataFrame) -> DataFrame:
    """Events per collection, distinct document ids and time range."""
    return log.groupBy("object").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.get_json_object("payload", "$._id")).alias("distinct_ids"),
        F.min("source_ts").alias("first_source_ts"),
        F.max("source_ts").alias("last_source_ts"),
    )


def late_lines(lines: DataFrame) -> DataFrame:
    """Event lines sitting in a folder later than their source minute, with
    the lateness in whole minutes."""
    events = lines.where(line_kind("line") == KIND_EVENT)
    log = events_to_log(events, keep=["path", "line_no"])
    late = log.where(F.col("source_ts").isNotNull()).select(
        "path", "line_no", "uuid",
        F.get_json_object("payload", "$._id").alias("_id"),
        "source_ts",
        minutes_crossed(F.col("source_ts"), folder_minute("path")).alias("lateness_minutes"),
    )
    return late.where(F.col("lateness_minutes") > 0)


# ---------------------------------------------------------------------------
# Published table
# ---------------------------------------------------------------------------


def case_variants(reduced: DataFrame, column: str = "email_domain") -> DataFrame:
    """Values that differ only by letter case or surrounding spaces."""
    rows = reduced.where(F.col(column).isNotNull()).select(
        F.lower(F.trim(F.col(column))).alias("normal_domain"), F.col(column).alias("raw")
    )
    per_raw = rows.groupBy("normal_domain", "raw").agg(F.count(F.lit(1)).alias("n"))
    per_norm = per_raw.groupBy("normal_domain").agg(
        F.array_sort(F.collect_list("raw")).alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )
    return per_norm.where(F.size("variants") > 1)


def small_groups(reduced: DataFrame, quasi: list[str], k: int = 5, key: str = "_id") -> DataFrame:
    """Combinations of quasi-identifiers held by fewer than ``k`` distinct
    current keys."""
    per = reduced.where(F.col("is_current")).groupBy(*quasi).agg(F.count_distinct(key).alias("users"))
    return per.where(F.col("users") < k)

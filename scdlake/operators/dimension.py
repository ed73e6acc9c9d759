"""A type-2 history used as a dimension table, and comparisons of its states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdlake.operators.history import VERSION_BLOCK
from scdlake.operators.joins import broadcast_if_small
from scdlake.operators.sequence import SURROGATE_BUCKET, carry_forward, neighbour, number_rows
from scdlake.session import stage


def with_version_at(facts: DataFrame, versions: DataFrame, key: str, time: str, attributes: list[str], dimension_key: str = "_id") -> DataFrame:
    """Attach to each fact ``surrogate_key`` and ``attributes`` of the version of its ``key`` valid at its ``time``.

    Where intervals overlap, the version with the greatest surrogate key counts.
    That is the greatest one that began by then: its successor, if there is one,
    began later or has no time, so it is still valid.  Facts and versions are
    therefore laid out on one timeline for each key, and the greatest version so
    far is carried along it, in blocks, so that a busy key is spread over many
    tasks.  No interval is compared with another, and each fact stays one row;
    those without a key, a time or a version get NULLs.
    """
    facts = stage(facts.withColumn("_row", F.monotonically_increasing_id()), "facts")
    moments = facts.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(F.col(key).alias("_key"), F.col(time).alias("_at"), "_row")
    keys = broadcast_if_small(moments.select("_key").distinct())
    version = F.struct("surrogate_key", *attributes, "valid_to").alias("_version")
    begun = versions.where("valid_from is not null").select(F.col(dimension_key).alias("_key"), F.col("valid_from").alias("_at"), version).join(
        keys, "_key", "left_semi")
    timeline = number_rows(
        begun.unionByName(moments, allowMissingColumns=True), [F.col("_key").asc(), F.col("_at").asc(), F.col("_row").asc_nulls_first()], "_place")
    carried = carry_forward(timeline, ["_key"], F.floor(F.col("_place") / VERSION_BLOCK), ["_place"], "_version", "_valid")
    found = carried.where(F.col("_row").isNotNull() & (F.col("_at") < F.col("_valid.valid_to"))).select("_row", "_valid")
    return facts.join(found, "_row", "left").select(
        *[c for c in facts.columns if c != "_row"], *[F.col(f"_valid.{c}").alias(c) for c in ("surrogate_key", *attributes)])


def key_states(versions: DataFrame, columns: list[str], key: str = "_id") -> DataFrame:
    """``columns`` of the current version of every key; of several, of the one with the greatest surrogate key."""
    current = versions.where(F.col("is_current") & F.col(key).isNotNull())
    return current.groupBy(key).agg(F.max_by(F.struct(*columns), "surrogate_key").alias("state"))


def state_changes(before: DataFrame, after: DataFrame, columns: list[str], key: str = "_id") -> DataFrame:
    """What turns the key states of one history into those of another: ``INSERT``, ``UPDATE`` and ``DELETE`` rows."""
    old, new = (key_states(x, columns, key).withColumnRenamed("state", name) for x, name in ((before, "old"), (after, "new")))
    operation = F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE").otherwise("UPDATE")
    return old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        key, operation.alias("operation"), *[F.col(f"new.{c}").alias(c) for c in columns])


def field_audit(history: DataFrame, fields: list[str], key: str = "_id") -> DataFrame:
    """One row for each field that differs between a version and the one before it, deletes left out."""
    live = history.where((F.col("is_deleted") == F.lit(False)) & F.col(key).isNotNull()).select(key, "surrogate_key", "valid_from", *fields)
    pairs = neighbour(live, [key], F.floor(F.col("surrogate_key") / SURROGATE_BUCKET), ["surrogate_key"], fields, direction="prev")
    text = lambda c: F.col(c).cast("string")
    change = lambda f: F.when(~F.col(f).eqNullSafe(F.col(f"prev_{f}")), F.struct(
        F.lit(f).alias("field"), text(f"prev_{f}").alias("old_value"), text(f).alias("new_value")))
    return pairs.where("prev_exists").select(
        "surrogate_key", key, F.col("valid_from").alias("changed_at"), F.explode(F.array_compact(F.array(*map(change, fields)))).alias("c")
    ).select("surrogate_key", key, "changed_at", "c.*")

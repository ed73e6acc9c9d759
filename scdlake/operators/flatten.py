"""Event-log rows -> typed change rows (one per user event).

Each JSON column is parsed once with a declared schema whose leaves are text,
then cast: birthday only when it is a valid ``yyyy-MM-dd``, coordinates from a
number or a numeric string, the delete flag to boolean.  Bad values become
NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scdlake import schemas
from scdlake.functions.events import sort_key, valid_date

# Columns of a flattened change row, before history columns are added.
CHANGE_COLUMNS = (
    ["uuid"]
    + schemas.DOCUMENT_COLUMNS
    + ["change_type", "is_deleted", "sort_keys", "sort_key_1", "sort_key_2", "source_ts"]
)


def number(text: Column) -> Column:
    """The value of a decimal number's text, else NULL; a cast alone also takes
    suffixes such as ``1.5d``."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def collection(log: DataFrame, name: str = "users") -> DataFrame:
    """Rows of one collection; the name is compared as exact text."""
    return log.where(F.col("object") == F.lit(name))


def flatten_changes(log: DataFrame, name: str = "users", keep: list[str] | None = None, checks: bool = False) -> DataFrame:
    """Typed change rows of collection ``name``: document fields, change
    metadata and unpacked sort keys.  One row per kept log row; no window,
    no ordering.  ``keep`` carries extra log columns along; ``checks`` adds
    ``bad_birthday``, true where the text of a birthday is no valid date."""
    rows = collection(log, name)
    p = F.from_json("payload", schemas.PAYLOAD)
    m = F.from_json("source_metadata", schemas.SOURCE_METADATA)
    rows = rows.select(
        *(keep or []),
        "uuid", "sort_keys", "source_ts",
        p.alias("_p"), m.alias("_m"),
    )
    a = F.col("_p.address")
    return rows.select(
        *(keep or []),
        "uuid",
        F.col("_p._id").alias("_id"),
        F.col("_p.firstname").alias("firstname"),
        F.col("_p.lastname").alias("lastname"),
        F.col("_p.email").alias("email"),
        F.col("_p.phone").alias("phone"),
        valid_date(F.col("_p.birthday")).alias("birthday"),
        F.col("_p.gender").alias("gender"),
        a["street"].alias("street"),
        a["city"].alias("city"),
        a["zipcode"].alias("zipcode"),
        a["country"].alias("country"),
        number(a["latitude"]).alias("latitude"),
        number(a["longitude"]).alias("longitude"),
        F.col("_p.website").alias("website"),
        F.col("_p.image").alias("image"),
        F.col("_m.change_type").alias("change_type"),
        F.col("_m.is_deleted").try_cast("boolean").alias("is_deleted"),
        F.col("sort_keys"),
        sort_key("sort_keys", 0).alias("sort_key_1"),
        sort_key("sort_keys", 1).alias("sort_key_2"),
        F.col("source_ts"),
        *([(F.col("_p.birthday").isNotNull() & valid_date(F.col("_p.birthday")).isNull()).alias("bad_birthday")] if checks else []),
    )

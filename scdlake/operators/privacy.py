"""History -> reduced table without direct identifiers (gold).

An allow-list projection: surrogate key, ``_id``, country, validity and flags
are kept; e-mail becomes its domain and birthday a ten-year age group.  Names,
e-mail, phone, birthday, street, city, zip code, coordinates, website and
image never leave.  ``_id`` stays, so the table is pseudonymous, not
anonymous.  No shuffle: it keeps the history's partitioning and order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from scdlake import schemas
from scdlake.functions.privacy import age_group, email_domain


def reduce_pii(history: DataFrame, as_of: dt.date, width: int = 10) -> DataFrame:
    """The 9-column reduced table.  ``as_of`` is the reference date for ages
    (the run date in production; pinned in tests)."""
    return history.select(
        "surrogate_key",
        "_id",
        email_domain("email").alias("email_domain"),
        age_group("birthday", as_of, width).alias("age_group"),
        "country",
        "valid_from",
        "valid_to",
        "is_current",
        "is_deleted",
    ).select(*schemas.REDUCED_COLUMNS)

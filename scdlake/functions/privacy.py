"""Generalisations used to publish history without direct identifiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def email_domain(email: Column | str) -> Column:
    """Text after the first ``@`` up to the next ``@`` or the end.

    No trimming or case change; ``''`` when there is no ``@``; NULL for NULL.
    """
    c = F.col(email) if isinstance(email, str) else email
    return F.split_part(c, F.lit("@"), F.lit(2))


def age_group(birthday: Column | str, as_of: dt.date | Column, width: int = 10) -> Column:
    """Age bucket such as ``[30-40]``; the age counts calendar years only
    (``year(as_of) - year(birthday)``), so 1996-12-31 is 30 on 2026-03-01.
    NULL when the birthday is NULL."""
    b = F.col(birthday) if isinstance(birthday, str) else birthday
    ref = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    age = F.year(ref) - F.year(b)
    low = (F.floor(age / F.lit(width)) * width).cast("int")
    return F.when(
        b.isNotNull(),
        F.concat(F.lit("["), low.cast("string"), F.lit("-"), (low + width).cast("string"), F.lit("]")),
    )

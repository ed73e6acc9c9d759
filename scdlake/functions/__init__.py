"""Column expressions shared by the operators; all built-in Spark functions."""

from scdlake.functions.events import (
    event_time,
    folder_minute,
    minute_folder,
    minutes_crossed,
    seconds_between,
    sort_key,
    valid_date,
    version_order,
)
from scdlake.functions.privacy import age_group, email_domain

__all__ = [
    "age_group",
    "email_domain",
    "event_time",
    "folder_minute",
    "minute_folder",
    "minutes_crossed",
    "seconds_between",
    "sort_key",
    "valid_date",
    "version_order",
]

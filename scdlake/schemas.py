"""Declared schemas of the event envelope and of each table layer.

Nested parts of an event are declared as strings so that ``from_json`` hands
them back as compact JSON text, exactly what the event log stores.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Top-level members of a change event, in their usual order.
ENVELOPE = T.StructType(
    [
        T.StructField("uuid", S),
        T.StructField("read_timestamp", S),
        T.StructField("source_timestamp", S),
        T.StructField("object", S),
        T.StructField("read_method", S),
        T.StructField("stream_name", S),
        T.StructField("sort_keys", S),
        T.StructField("source_metadata", S),
        T.StructField("payload", S),
        T.StructField("update_description", S),
    ]
)

# The append-only event log (bronze): 11 columns.
LOG = T.StructType(
    [
        T.StructField("uuid", S),
        T.StructField("read_ts", T.TimestampNTZType()),
        T.StructField("source_ts", T.TimestampNTZType()),
        T.StructField("object", S),
        T.StructField("read_method", S),
        T.StructField("stream_name", S),
        T.StructField("sort_keys", S),
        T.StructField("source_metadata", S),
        T.StructField("payload", S),
        T.StructField("update_description", S),
        T.StructField("raw_json", S),
    ]
)
LOG_COLUMNS = [f.name for f in LOG.fields]

# Document members read from a user payload; every leaf as text.
ADDRESS = T.StructType(
    [
        T.StructField("street", S),
        T.StructField("city", S),
        T.StructField("zipcode", S),
        T.StructField("country", S),
        T.StructField("latitude", S),
        T.StructField("longitude", S),
    ]
)
PAYLOAD = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("firstname", S),
        T.StructField("lastname", S),
        T.StructField("email", S),
        T.StructField("phone", S),
        T.StructField("birthday", S),
        T.StructField("gender", S),
        T.StructField("address", ADDRESS),
        T.StructField("website", S),
        T.StructField("image", S),
    ]
)
SOURCE_METADATA = T.StructType(
    [
        T.StructField("change_type", S),
        T.StructField("is_deleted", S),
        T.StructField("cluster_time", T.StructType([T.StructField("t", S), T.StructField("i", S)])),
    ]
)

# Document fields of one version, in history order.
DOCUMENT_COLUMNS = [
    "_id", "firstname", "lastname", "email", "phone", "birthday", "gender",
    "street", "city", "zipcode", "country", "latitude", "longitude", "website", "image",
]

# The type-2 history (silver): 24 columns.
HISTORY_COLUMNS = (
    ["surrogate_key"]
    + DOCUMENT_COLUMNS
    + ["change_type", "is_deleted", "sort_keys", "sort_key_1", "sort_key_2",
       "valid_from", "valid_to", "is_current"]
)

# The reduced table without direct identifiers (gold): 9 columns.
REDUCED_COLUMNS = [
    "surrogate_key", "_id", "email_domain", "age_group", "country",
    "valid_from", "valid_to", "is_current", "is_deleted",
]

# Lines of the landing zone: one row per physical line of a landed file.
LINES = T.StructType(
    [
        T.StructField("path", S),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line", S),
    ]
)

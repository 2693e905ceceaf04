"""Declared shapes of the entitlement table, its change envelope and carriers."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 assignment columns in table and wire order.
ASSIGNMENT_FIELDS = (
    "id", "poolKey", "poolType", "subjectId", "subjectType", "subscriberContextId",
    "features", "subscriptionIdentifier", "assignmentType", "enabled", "createdAt",
    "updatedAt", "createdBy", "updatedBy", "utsMigrationId",
)

# Required string columns of a row image (the six key columns).
REQUIRED_FIELDS = ("id", "poolKey", "poolType", "subjectId", "subjectType", "subscriberContextId")
TIMESTAMP_FIELDS = ("createdAt", "updatedAt")
FLAG_FIELD = "enabled"
LOOSE_FIELDS = (FLAG_FIELD,) + TIMESTAMP_FIELDS
STRING_FIELDS = tuple(f for f in ASSIGNMENT_FIELDS if f not in LOOSE_FIELDS)

PRIMARY_KEY = ("id",)
UNIQUE_KEY = ("subjectId", "subscriberContextId", "poolType", "poolKey")

# Declared varchar widths of the table's string columns.
COLUMN_WIDTHS = {
    "id": 240, "poolKey": 200, "poolType": 50, "subjectId": 200, "subjectType": 50,
    "subscriberContextId": 200, "subscriptionIdentifier": 200, "assignmentType": 20,
    "createdBy": 200, "updatedBy": 200, "utsMigrationId": 255,
}

# Comparison rule of the source table's keys: case, accent and trailing-space blind.
KEY_COLLATION = "UNICODE_CI_AI_RTRIM"

CAPTURED_DB = "entitlement_db"
CAPTURED_TABLE = "assignments"
UNKNOWN_ROUTING_KEY = "unknown-poolKey"


def image_parse_type() -> T.StructType:
    """A row image as it lands in JSON: strings typed, loose fields kept as variant."""
    return T.StructType([
        T.StructField(f, T.VariantType() if f in LOOSE_FIELDS else T.StringType())
        for f in ASSIGNMENT_FIELDS
    ])


def envelope_parse_type() -> T.StructType:
    img = image_parse_type()
    return T.StructType([
        T.StructField("before", img),
        T.StructField("after", img),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.StringType()),
        T.StructField("source", T.StructType([
            T.StructField("db", T.StringType()), T.StructField("table", T.StringType())])),
    ])


def image_type() -> T.StructType:
    """A normalised row image."""
    out = []
    for f in ASSIGNMENT_FIELDS:
        if f == FLAG_FIELD:
            t = T.BooleanType()
        elif f in TIMESTAMP_FIELDS:
            t = T.TimestampType()
        else:
            t = T.StringType()
        out.append(T.StructField(f, t))
    return T.StructType(out)


RAW_CHANGES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


def flat_image_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{f}" for f in ASSIGNMENT_FIELDS]


# Column order of a decoded change event.
EVENT_COLUMNS = (["seq", "op", "ts_ms", "has_before", "has_after"]
                 + flat_image_columns("before") + flat_image_columns("after"))

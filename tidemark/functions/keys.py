"""Message keys, routing keys and collated key comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import KEY_COLLATION, UNKNOWN_ROUTING_KEY


def routing_key(after_key: Column, before_key: Column, fallback: str = UNKNOWN_ROUTING_KEY) -> Column:
    """Grouping key: the after image's value, else the before image's, else the fallback."""
    return F.coalesce(after_key, before_key, F.lit(fallback))


def message_key(after_key: Column, before_key: Column) -> Column:
    """Key bytes: UTF-8 of the after value, else the before value, else null ('' is a real key)."""
    return F.encode(F.coalesce(after_key, before_key), "UTF-8")


def collated(c: Column, collation: str = KEY_COLLATION) -> Column:
    """The column under the table's key collation (case, accent and trailing-space blind)."""
    return F.collate(c, collation)


def collated_eq(a: Column, b: Column, collation: str = KEY_COLLATION) -> Column:
    return collated(a, collation) == collated(b, collation)


def partition_for(key: Column, n: int) -> Column:
    """Stable output partition in [0, n) for a key: equal keys share a partition."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

"""Normalisation of loosely typed JSON values to the table's column types.

Flags follow the source connector's rule: a JSON boolean is itself, a number is
true when its 32-bit integer value is non-zero (fractions truncate toward zero,
integers keep their low 32 bits), and everything else - strings such as
"false" included, null and absent - is true.

Instants are epoch milliseconds when the JSON value is a number.  A string must
be a full ISO-8601 instant (date, 'T', hours, minutes, seconds, optional
fraction, 'Z' or a +hh:mm offset); it is converted to UTC and truncated toward
the past to whole milliseconds.  Anything else is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an ISO-8601 instant accepted as a timestamp.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def variant_kind(v: Column) -> Column:
    """Type name of a variant value ('BOOLEAN', 'BIGINT', 'STRING', 'VOID', ...); null if absent."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    return variant_kind(v).rlike(_NUMBER_TYPES)


def flag_from_variant(v: Column) -> Column:
    """Boolean flag from a JSON value held as variant (absent -> true)."""
    kind = variant_kind(v)
    num = F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(v, "$", "decimal(38,9)"))
    truncated = num - (num % F.lit(1))
    low32_nonzero = F.pmod(truncated, F.lit(4294967296)) != 0
    return (F.when(kind == "BOOLEAN", F.variant_get(v, "$", "boolean"))
            .when(kind.rlike(_NUMBER_TYPES), F.coalesce(low32_nonzero, F.lit(True)))
            .otherwise(F.lit(True)))


def flag_from_tinyint(c: Column) -> Column:
    """Stored tinyint flag: any non-zero value and null are true, 0 is false."""
    return F.coalesce(c != 0, F.lit(True))


def floor_to_millis(ts: Column) -> Column:
    """Truncate toward the past to whole milliseconds (UTC fields, so floor also before 1970)."""
    return F.date_trunc("millisecond", ts)


def instant_from_string(s: Column) -> Column:
    """ISO-8601 instant text -> timestamp floored to ms; null when not a valid instant."""
    return F.when(s.rlike(ISO_INSTANT_PATTERN), floor_to_millis(F.try_to_timestamp(s)))


def _from_millis(ms: Column) -> Column:
    """Epoch milliseconds -> timestamp; null beyond the years 0001 to 9999."""
    return F.when(ms.between(-62135596800000, 253402300799999), F.timestamp_millis(ms.try_cast("long")))


def instant_from_variant(v: Column) -> Column:
    """JSON number (epoch ms) or ISO instant string held as variant -> timestamp; null if invalid."""
    kind = variant_kind(v)
    ms = F.floor(F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(v, "$", "decimal(38,9)")))
    return (F.when(kind.rlike(_NUMBER_TYPES), _from_millis(ms))
            .when(kind == "STRING", instant_from_string(F.variant_get(v, "$", "string"))))


def instant_is_valid(v: Column) -> Column:
    """Whether a JSON value can be normalised to an instant (null and absent cannot)."""
    return F.coalesce(instant_from_variant(v).isNotNull(), F.lit(False))


def loose_parts(v: Column, name: str) -> list[Column]:
    """Inspect a variant once: keep it with its kind so later reads can be guarded by kind.

    Reading a variant as a type it does not hold fails internally, so every
    read below is guarded by the kind computed here.
    """
    return [v.alias(f"{name}__v"), variant_kind(v).alias(f"{name}__kind")]


def _num(name: str) -> Column:
    kind = F.col(f"{name}__kind")
    return F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(F.col(f"{name}__v"), "$", "decimal(38,9)"))


def flag_from_parts(name: str) -> Column:
    kind, v = F.col(f"{name}__kind"), F.col(f"{name}__v")
    num = _num(name)
    truncated = num - (num % F.lit(1))
    low32_nonzero = F.pmod(truncated, F.lit(4294967296)) != 0
    return (F.when(kind == "BOOLEAN", F.variant_get(v, "$", "boolean"))
            .when(kind.rlike(_NUMBER_TYPES), F.coalesce(low32_nonzero, F.lit(True)))
            .otherwise(F.lit(True)))


def instant_from_parts(name: str) -> Column:
    kind, v = F.col(f"{name}__kind"), F.col(f"{name}__v")
    text = F.when(kind == "STRING", F.variant_get(v, "$", "string"))
    return (F.when(kind.rlike(_NUMBER_TYPES), _from_millis(F.floor(_num(name))))
            .when(text.rlike(ISO_INSTANT_PATTERN), floor_to_millis(F.try_to_timestamp(text))))

"""Captured change log: parsing envelopes and keeping the captured tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.jsondoc import json_object
from tidemark.schemas import CAPTURED_DB, CAPTURED_TABLE, envelope_parse_type

PARSED = "_env"


def parse_envelopes(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_env``, the envelope parsed once with an explicit schema; null if the text is not a JSON object.

    Loose image fields stay variants so their JSON type can be inspected.  The parse sits
    in a one-element generator: predicates on its fields then stay above it
    instead of being pushed below and re-parsing the text once per reference.
    """
    return raw.select("*", F.explode(F.array(json_object(F.col(value_col), envelope_parse_type()))).alias(PARSED))


def is_object(env: Column | None = None) -> Column:
    return (F.col(PARSED) if env is None else env).isNotNull()


def has_image(env: Column, image: str, value: Column) -> Column:
    """Whether the envelope has a ``before`` or ``after`` that isn't null.

    One that is no object, such as a list, was parsed as null; the text is searched only if it may hold such a one.
    """
    odd = value.rlike(rf'"{image}"\s*:\s*[^\s{{n]')
    return env[image].isNotNull() | F.coalesce(F.when(env.isNotNull() & odd, F.get_json_object(value, f"$.{image}").isNotNull()), F.lit(False))


def is_captured(env: Column | None = None, db: str = CAPTURED_DB, table: str = CAPTURED_TABLE) -> Column:
    """Exactly the captured table: ``source.db`` and ``source.table`` equal the names."""
    env = F.col(PARSED) if env is None else env
    return is_object(env) & (env["source"]["db"] == db) & (env["source"]["table"] == table)


def _any_full_match(c: Column, patterns: Sequence[str]) -> Column:
    conds = [c.rlike(f"^(?:{p})$") for p in patterns]
    out = F.lit(False)
    for cond in conds:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def filter_captured(raw: DataFrame, databases: Sequence[str], tables: Sequence[str]) -> DataFrame:
    """Keep raw change rows whose database and ``db.table`` each fully match a listed regex.

    Rows that do not parse as a JSON object are dropped; kept rows are returned
    unchanged, repeats included.
    """
    env = json_object(F.col("value"), T.StructType([envelope_parse_type()["source"]]))
    src = env["source"]
    qualified = F.concat_ws(".", src["db"], src["table"])
    keep = (env.isNotNull()
            & _any_full_match(src["db"], databases) & src["db"].isNotNull() & src["table"].isNotNull()
            & _any_full_match(qualified, tables))
    return raw.where(keep)

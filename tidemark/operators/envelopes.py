"""Decoding captured change envelopes into typed, flattened before/after events.

One parse of the JSON text per row feeds everything: the captured-table test,
the rejects with all their reasons, and the normalised image columns.  Rows
repeating a log position count once: the first arrival wins, of equal arrivals
the one whose text has the smallest digest, and carries the earliest arrival time of all copies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.normalize import (flag_from_parts, flag_from_variant, instant_from_parts,
                                          instant_from_variant, is_json_number, loose_parts)
from tidemark.schemas import (ASSIGNMENT_FIELDS, EVENT_COLUMNS, FLAG_FIELD, LOOSE_FIELDS, REQUIRED_FIELDS,
                              TIMESTAMP_FIELDS)
from tidemark.sources.changes import PARSED, has_image, is_captured, is_object, parse_envelopes

REASONS = ("bad_timestamp", "missing_op", "missing_required", "unparseable")


def whole_millis(text: Column) -> Column:
    """Milliseconds from the text of a JSON number, or of a string that holds one; null for all else."""
    return F.floor(text.try_cast("decimal(38,9)")).try_cast("long")


def _stage_parts(env: Column) -> list[Column]:
    """First projection: image presence, string fields and one inspection per loose field."""
    cols = [F.col("seq"), F.col("arrived_at"), F.col("value"),
            is_object(env).alias("_object"), is_captured(env).alias("captured"),
            env["op"].alias("op"), whole_millis(env["ts_ms"]).alias("ts_ms")]
    for image in ("before", "after"):
        img = env[image]
        cols.append(has_image(env, image, F.col("value")).alias(f"has_{image}"))
        for f in ASSIGNMENT_FIELDS:
            if f in LOOSE_FIELDS:
                cols.extend(loose_parts(img[f], f"{image}_{f}"))
            else:
                cols.append(img[f].alias(f"{image}_{f}"))
    return cols


def _stage_values(parts: DataFrame) -> DataFrame:
    """Second projection: normalised flags and instants from the inspected parts."""
    out = []
    for c in parts.columns:
        if "__" in c:
            continue
        out.append(F.col(c))
    for image in ("before", "after"):
        out.append(F.when(F.col(f"has_{image}"), flag_from_parts(f"{image}_{FLAG_FIELD}")).alias(f"{image}_{FLAG_FIELD}"))
        for f in TIMESTAMP_FIELDS:
            out.append(instant_from_parts(f"{image}_{f}").alias(f"{image}_{f}"))
    return parts.select(*out)


def _stage_reasons() -> Column:
    def image_flags(image: str):
        present = F.col(f"has_{image}")
        missing = F.lit(False)
        for f in REQUIRED_FIELDS:
            missing = missing | F.col(f"{image}_{f}").isNull()
        bad = F.lit(False)
        for f in TIMESTAMP_FIELDS:
            bad = bad | F.col(f"{image}_{f}").isNull()
        return present & missing, present & bad
    b_missing, b_bad = image_flags("before")
    a_missing, a_bad = image_flags("after")
    return F.when(~F.col("_object"), F.array(F.lit("unparseable"))).otherwise(F.array_compact(F.array(
        F.when(b_bad | a_bad, F.lit("bad_timestamp")),
        F.when(F.col("op").isNull(), F.lit("missing_op")),
        F.when(b_missing | a_missing, F.lit("missing_required")),
    )))


def classify_changes(raw: DataFrame) -> DataFrame:
    """One row per considered raw row (captured events and unparseable rows) with verdict and images.

    Columns: seq, arrived_at, captured, reasons, value (kept only for rejected rows), and the
    decoded event columns.  Three narrow projections, no shuffle.
    """
    p = parse_envelopes(raw)
    env = F.col(PARSED)
    considered = p.where(~is_object(env) | is_captured(env))
    values = _stage_values(considered.select(*_stage_parts(env)))
    with_reasons = values.withColumn("reasons", _stage_reasons())
    return with_reasons.select(
        "seq", "arrived_at", F.xxhash64("value").alias("copy"), "captured", "reasons",
        F.when(F.size("reasons") > 0, F.col("value")).alias("value"),
        *EVENT_COLUMNS[1:])


def first_copies(classified: DataFrame) -> DataFrame:
    """One row per seq: the copy that arrived first, of those arriving together the one with the smallest ``copy``, a digest of its text.

    Applied to parts of a log and then to the results together, it gives the same as over the whole log.
    """
    payload = [c for c in classified.columns if c != "seq"]
    return (classified.groupBy("seq").agg(F.min_by(F.struct(*payload), F.struct("arrived_at", "copy")).alias("_e"))
            .select("seq", "_e.*"))


def first_per_seq(classified: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: one row per seq (earliest arrival), with ``first_arrival``."""
    return first_copies(classified).withColumnRenamed("arrived_at", "first_arrival").drop("copy")


def is_valid(classified: DataFrame) -> Column:
    return F.coalesce(classified["captured"] & (F.size("reasons") == 0), F.lit(False))


def events_and_rejects(copies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid events and the rejected seqs of classified changes, each seq being there once."""
    return (copies.where(is_valid(copies)).select(*EVENT_COLUMNS),
            copies.where(~is_valid(copies)).select("seq", F.array_sort("reasons").alias("reasons"), "value"))


def decode_envelopes(raw: DataFrame, with_arrival: bool = False, columns: Sequence[str] = EVENT_COLUMNS[1:]) -> DataFrame:
    """Valid captured events, one per seq, flattened and normalised: ``seq`` and the event ``columns`` asked for.

    Copies of a seq may differ, so the one that counts is chosen before the verdict.  That choice shuffles
    all columns it returns, so jobs name those that they need.
    """
    c = classify_changes(raw)
    d = first_per_seq(c.select("seq", "arrived_at", "copy", is_valid(c).alias("_valid"), *columns))
    return d.where("_valid").select("seq", *columns, *(["first_arrival"] if with_arrival else []))


def split_valid_changes(raw: DataFrame) -> DataFrame:
    """Rejected seqs with every reason and the raw value."""
    c = classify_changes(raw)
    d = first_per_seq(c.select("seq", "arrived_at", "copy", "captured", "reasons", "value"))
    return d.where(~is_valid(d)).select("seq", F.array_sort("reasons").alias("reasons"), "value")


def _per_image(captured: DataFrame, entries: list[Column]) -> DataFrame:
    """One row per entry whose image is present, all from the one copy of a seq that counts."""
    copies = captured.select("seq", F.struct("arrived_at", F.xxhash64("value")).alias("_order"), F.array(*entries).alias("_entries"))
    return (copies.groupBy("seq").agg(F.min_by("_entries", "_order").alias("_entries"))
            .select("seq", F.inline("_entries")).where("present").drop("present"))


def _as_written(text: Column, field: str, document: Column) -> Column:
    """A number's digits as the document has them; the parser writes large fractions with an exponent."""
    written = F.regexp_extract_all(document, F.lit(rf'(?<!\\)"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), 1)
    same = F.filter(written, lambda w: w.try_cast("double") == text.try_cast("double"))
    return F.when(text.rlike("[.eE]"), F.coalesce(F.try_element_at(same, F.lit(1)), text)).otherwise(text)


def _loose_values(raw: DataFrame, fields: Sequence[str], more: Callable[[Column], list[Column]]) -> DataFrame:
    """Per present image and loose field of each captured seq: the JSON text of its value, and what ``more`` makes of it."""
    env, entries = F.col(PARSED), []
    texts = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    texts = F.from_json("value", T.StructType([T.StructField(image, texts) for image in ("before", "after")]))
    for image in ("before", "after"):
        for field in fields:
            v = env[image][field]
            kind = F.schema_of_variant(v)
            parsed = F.col("_txt")[image][field]
            text = (F.when(kind == "VOID", "null").when(kind == "STRING", F.to_json(v))
                    .when(is_json_number(v), _as_written(parsed, field, F.col("value"))).when(v.isNotNull(), parsed))
            entries.append(F.struct(F.lit(image).alias("image"), F.lit(field).alias("field"), has_image(env, image, F.col("value")).alias("present"),
                                    text.alias("raw"), *more(v)))
    return _per_image(parse_envelopes(raw).where(is_captured(env)).withColumn("_txt", texts), entries)


def normalize_flags_report(raw: DataFrame) -> DataFrame:
    """Per present image of each captured seq: the enabled value's JSON text and its flag."""
    return _loose_values(raw, [FLAG_FIELD], lambda v: [flag_from_variant(v).alias("enabled")]).drop("field")


def normalize_timestamps_report(raw: DataFrame) -> DataFrame:
    """Per present image and timestamp field of each captured seq: JSON text, instant, validity."""
    def instant(v: Column) -> list[Column]:
        ts = instant_from_variant(v)
        return [ts.alias("ts"), ts.isNotNull().alias("valid")]
    return _loose_values(raw, TIMESTAMP_FIELDS, instant)

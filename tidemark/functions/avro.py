"""Avro binary encoding as Spark expressions, and a small decoder for executor-side use.

Encoding stays inside the JVM: zig-zag varints are assembled from shifts and
masks, strings from their UTF-8 bytes, records by concatenation, nullable
unions by a branch byte.  Decoding a variable-length record needs a cursor, so
it runs as a per-batch Python helper inside ``mapInArrow`` on the executors.
Supported types: null, boolean, int, long, float, double, string, bytes,
record, union, array, map, enum and named references.
"""

from __future__ import annotations

import json
import struct

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_MAGIC = b"\x00"


def zigzag_varint(n: Column, max_bytes: int = 10) -> Column:
    """Avro long/int encoding as binary; ``max_bytes`` is 10 for longs and 5 for ints and lengths.

    The number is bound by a lambda, so its expression exists once and the generated code stays small.
    """
    def groups(z: Column, i: int = 0) -> Column:
        rest = F.shiftrightunsigned(z, 7 * i)
        if i == max_bytes - 1:
            return F.char(rest)
        more = F.concat(F.char(rest.bitwiseAND(F.lit(127)).bitwiseOR(F.lit(128))), groups(z, i + 1))
        return F.when(F.shiftrightunsigned(z, 7 * (i + 1)) == 0, F.char(rest)).otherwise(more)

    n = n.cast("long")
    zigzag = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    return F.encode(F.transform(F.array(zigzag), lambda z: groups(z))[0], "ISO-8859-1")


def _empty() -> Column:
    return F.unhex(F.lit(""))


def _named_types(schema, names: dict) -> None:
    if isinstance(schema, dict):
        if schema.get("type") in ("record", "enum", "fixed") and "name" in schema:
            names[schema["name"]] = schema
            ns = schema.get("namespace")
            if ns:
                names[f"{ns}.{schema['name']}"] = schema
        for f in schema.get("fields", []):
            _named_types(f["type"], names)
        for k in ("items", "values"):
            if k in schema:
                _named_types(schema[k], names)
    elif isinstance(schema, list):
        for s in schema:
            _named_types(s, names)


def encode(schema, value: Column, names: dict | None = None) -> Column:
    """Avro binary encoding of ``value`` under ``schema`` (parsed JSON)."""
    if names is None:
        names = {}
        _named_types(schema, names)
    if isinstance(schema, str) and schema in names:
        schema = names[schema]
    t = schema["type"] if isinstance(schema, dict) else schema
    if isinstance(schema, list):
        branches = schema
        non_null = [i for i, b in enumerate(branches) if b != "null"]
        if len(non_null) != 1:
            raise ValueError("only unions of null and one type are encoded")
        i = non_null[0]
        enc = F.concat(F.unhex(F.lit(format(2 * i, "02x"))), encode(branches[i], value, names))
        if "null" in branches:
            return F.when(value.isNull(), F.unhex(F.lit(format(2 * branches.index("null"), "02x")))).otherwise(enc)
        return enc
    if isinstance(t, (dict, list)):
        return encode(t, value, names)
    if t == "null":
        return _empty()
    if t == "boolean":
        return F.unhex(F.when(value, F.lit("01")).otherwise(F.lit("00")))
    if t == "int":
        return zigzag_varint(value, 5)
    if t == "long":
        return zigzag_varint(value)
    if t == "string":
        b = F.encode(value, "UTF-8")
        return F.concat(zigzag_varint(F.octet_length(b), 5), b)
    if t == "bytes":
        return F.concat(zigzag_varint(F.octet_length(value), 5), value)
    if t == "record":
        return F.concat(*[encode(f["type"], value[f["name"]], names) for f in schema["fields"]])
    raise ValueError(f"unsupported Avro type for encoding: {t}")


def frame_header(schema_id: int) -> Column:
    """Registry framing: byte 0 then the schema id as four big-endian bytes."""
    return F.unhex(F.lit("00" + format(schema_id, "08x")))


def frame_schema_id(value: Column) -> Column:
    """The 4-byte big-endian id of a framed value, as a signed integer; null when shorter than 5 bytes or not magic 0."""
    ok = (F.octet_length(value) >= 5) & (F.substring(value, 1, 1) == F.lit(FRAME_MAGIC))
    id_ = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    return F.when(ok, (id_ - F.when(id_ >= 2**31, 2**32).otherwise(0)).cast("int"))


# ---- decoding (runs inside executor tasks, one record at a time within an Arrow batch) ----

class AvroDecodeError(ValueError):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise AvroDecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint too long")
    if acc >> 64:
        raise AvroDecodeError("varint beyond 64 bits")
    return (acc >> 1) ^ -(acc & 1), pos


def _take(buf: bytes, pos: int, n: int) -> tuple[bytes, int]:
    if n < 0 or pos + n > len(buf):
        raise AvroDecodeError("truncated value")
    return buf[pos:pos + n], pos + n


def _decode(schema, buf: bytes, pos: int, names: dict):
    if isinstance(schema, str) and schema in names:
        schema = names[schema]
    if isinstance(schema, list):
        idx, pos = _read_long(buf, pos)
        if not 0 <= idx < len(schema):
            raise AvroDecodeError("bad union branch")
        return _decode(schema[idx], buf, pos, names)
    t = schema["type"] if isinstance(schema, dict) else schema
    if isinstance(t, (dict, list)):
        return _decode(t, buf, pos, names)
    if t == "null":
        return None, pos
    if t == "boolean":
        b, pos = _take(buf, pos, 1)
        if b[0] > 1:
            raise AvroDecodeError("bad boolean")
        return b[0] == 1, pos
    if t in ("int", "long"):
        v, pos = _read_long(buf, pos)
        if t == "int" and not -(1 << 31) <= v < (1 << 31):
            raise AvroDecodeError("int out of range")
        return v, pos
    if t == "float":
        b, pos = _take(buf, pos, 4)
        return struct.unpack("<f", b)[0], pos
    if t == "double":
        b, pos = _take(buf, pos, 8)
        return struct.unpack("<d", b)[0], pos
    if t in ("string", "bytes"):
        n, pos = _read_long(buf, pos)
        b, pos = _take(buf, pos, n)
        if t == "bytes":
            return b, pos
        try:
            return b.decode("utf-8"), pos
        except UnicodeDecodeError as e:
            raise AvroDecodeError("bad utf-8") from e
    if t == "enum":
        i, pos = _read_long(buf, pos)
        return schema["symbols"][i], pos
    if t == "record":
        out = {}
        for f in schema["fields"]:
            out[f["name"]], pos = _decode(f["type"], buf, pos, names)
        return out, pos
    if t in ("array", "map"):
        items = [] if t == "array" else {}
        while True:
            n, pos = _read_long(buf, pos)
            if n == 0:
                break
            if n < 0:
                _, pos = _read_long(buf, pos)
                n = -n
            for _ in range(n):
                if t == "array":
                    v, pos = _decode(schema["items"], buf, pos, names)
                    items.append(v)
                else:
                    k, pos = _decode("string", buf, pos, names)
                    items[k], pos = _decode(schema["values"], buf, pos, names)
        return items, pos
    raise AvroDecodeError(f"unsupported type {t}")


def decode_body(schema, body: bytes, names: dict | None = None) -> dict:
    """Decode exactly one record filling ``body``; raise AvroDecodeError otherwise."""
    if names is None:
        names = {}
        _named_types(schema, names)
    value, pos = _decode(schema, body, 0, names)
    if pos != len(body):
        raise AvroDecodeError("trailing bytes")
    return value


def parse_schema(text: str):
    return json.loads(text)

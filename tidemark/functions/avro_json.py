"""Checking and reading JSON values under an Avro schema that comes with them.

A value follows its schema's JSON encoding: a union's value is null, or an object that names the branch, as in
``{"string": "x"}``.  Fields without a value take the schema's default.  Fields that the schema doesn't name are left out.
"""

from __future__ import annotations

import json

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
INTEGER_BITS = {"int": 31, "long": 63}


class Misfit(ValueError):
    """A value that its schema doesn't allow; the text names the field and what is wrong with it."""


def strict_json(text: str):
    """One whole JSON document; numbers that JSON lacks, such as NaN, are errors."""
    def constant(name: str):
        raise ValueError(f"{name} is not JSON")
    return json.loads(text, parse_constant=constant)


def type_name(schema) -> str:
    """The name by which a union's value tells its branch."""
    if isinstance(schema, dict):
        if "name" in schema and schema.get("type") in ("record", "enum", "fixed"):
            space = schema.get("namespace")
            return f"{space}.{schema['name']}" if space and "." not in schema["name"] else schema["name"]
        return type_name(schema["type"])
    return schema


def is_schema(schema, names: set[str] | None = None) -> bool:
    """Whether parsed JSON is an Avro schema; ``names`` holds the types defined so far."""
    names = set() if names is None else names
    if isinstance(schema, str):
        return schema in PRIMITIVES or schema in names
    if isinstance(schema, list):
        return bool(schema) and all(not isinstance(s, list) and is_schema(s, names) for s in schema)
    if not isinstance(schema, dict):
        return False
    kind = schema.get("type")
    if kind in ("record", "enum", "fixed"):
        if not isinstance(schema.get("name"), str):
            return False
        names |= {schema["name"], type_name(schema)}
    if kind == "record":
        fields = schema.get("fields")
        return isinstance(fields, list) and all(
            isinstance(f, dict) and isinstance(f.get("name"), str) and is_schema(f.get("type"), names) for f in fields)
    if kind == "enum":
        return isinstance(schema.get("symbols"), list)
    if kind == "fixed":
        return isinstance(schema.get("size"), int)
    if kind in ("array", "map"):
        return is_schema(schema.get("items" if kind == "array" else "values"), names)
    return is_schema(kind, names)


def is_record_schema(schema) -> bool:
    return isinstance(schema, dict) and schema.get("type") == "record" and is_schema(schema)


def read_value(schema, value, names: dict, default: bool = False):
    """The plain Python value that JSON stands for; defaults give a union's first branch without naming it."""
    schema = names.get(schema, schema) if isinstance(schema, str) else schema
    if isinstance(schema, list):
        if default:
            return read_value(schema[0], value, names, True)
        if value is None and "null" in schema:
            return None
        if isinstance(value, dict) and len(value) == 1:
            (branch, inner), = value.items()
            for s in schema:
                if s != "null" and branch.rpartition(".")[2] == type_name(s).rpartition(".")[2]:
                    return read_value(s, inner, names)
        raise Misfit("wrong type")
    kind = schema["type"] if isinstance(schema, dict) else schema
    if kind == "record":
        return read_record(schema, value, names)
    if kind == "array" and isinstance(value, list):
        return [read_value(schema["items"], v, names, default) for v in value]
    if kind == "map" and isinstance(value, dict):
        return {k: read_value(schema["values"], v, names, default) for k, v in value.items()}
    if kind in INTEGER_BITS:
        fits = isinstance(value, int) and not isinstance(value, bool) and -(1 << INTEGER_BITS[kind]) <= value < 1 << INTEGER_BITS[kind]
    elif kind in ("float", "double"):
        fits = isinstance(value, (int, float)) and not isinstance(value, bool)
    elif kind in ("string", "bytes", "fixed", "enum"):
        fits = isinstance(value, str) and (kind != "enum" or value in schema["symbols"]) and (kind != "fixed" or len(value) == schema["size"])
    elif isinstance(kind, (dict, list)):
        return read_value(kind, value, names, default)
    else:
        fits = value is None if kind == "null" else kind == "boolean" and isinstance(value, bool)
    if not fits:
        raise Misfit("wrong type")
    return value


def read_record(schema: dict, value, names: dict) -> dict:
    """A record's fields by name, defaults included."""
    if not isinstance(value, dict):
        raise Misfit("null value" if value is None else "wrong type")
    out = {}
    for field in schema["fields"]:
        name = field["name"]
        if name not in value and "default" not in field:
            raise Misfit(f"missing field {name}")
        try:
            out[name] = read_value(field["type"], value.get(name, field.get("default")), names, name not in value)
        except Misfit as e:
            raise Misfit(str(e) if " field " in str(e) else f"{e} in field {name}") from e
    return out

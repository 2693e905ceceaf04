"""Searching and editing JSON documents held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A JSON string token, optionally followed by the colon that makes it an object key.
STRING_TOKEN = r'"((?:[^"\\]|\\.)*+)"(\s*:)?'


def string_leaves(doc: Column) -> Column:
    """Every string value of a JSON document at any depth (object keys excluded), unescaped."""
    tokens = F.regexp_extract_all(doc, F.lit(STRING_TOKEN), 0)
    values = F.filter(tokens, lambda t: ~t.rlike(r":$"))
    return F.from_json(F.concat(F.lit("["), F.array_join(values, ","), F.lit("]")), "array<string>")


def any_like(strings: Column, pattern: Column) -> Column:
    """Whether any of the strings matches the LIKE pattern (% any run, _ any one character, a backslash itself)."""
    return F.coalesce(F.exists(strings, lambda x: F.like(x, F.replace(pattern, F.lit("\\"), F.lit("\\\\")))), F.lit(False))


def mentions(doc: Column, pattern: Column) -> Column:
    """Whether any string value of a document matches the pattern; a null document mentions nothing."""
    return any_like(string_leaves(doc), pattern)


def is_json(text: Column) -> Column:
    """Whether a text is one whole JSON document.

    The parser ignores what follows the first value, so the text must also parse as an array's only element
    and as an object's field; further text breaks one of them.
    """
    field = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit(',"b":0}')))
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return field.isNotNull() & element.isNotNull()


END = "_end"  # field of the mark that follows a text where it is parsed


def json_object(text: Column, fields: T.StructType) -> Column:
    """A text's fields if it is one whole JSON object, else null.  A field whose value has another type is null.

    The parser ignores what follows the first value.  So the text is parsed as an array's first element, with a mark
    as the second: further text makes the array invalid, or keeps the mark out of the second place.
    """
    marked = T.ArrayType(T.StructType([*fields, T.StructField(END, T.BooleanType())]))
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":true}}]')), marked)
    return F.transform(F.array(both), lambda a: F.when((F.size(a) == 2) & a[1][END], a[0]))[0]


def append_entry(doc: Column, entry_json: Column) -> Column:
    """Append an element to a JSON array document, wrapping any other document first."""
    empty = doc.rlike(r"^\s*\[\s*\]\s*$")
    is_array = doc.rlike(r"^\s*\[")
    body = F.regexp_extract(doc, r"^([\s\S]*)\]\s*$", 1)
    return (F.when(empty, F.concat(F.lit("["), entry_json, F.lit("]")))
            .when(is_array, F.concat(body, F.lit(", "), entry_json, F.lit("]")))
            .otherwise(F.concat(F.lit("["), doc, F.lit(", "), entry_json, F.lit("]"))))


def deny_entry(feature_id: Column) -> Column:
    """``{"id": feature_id, "grant_type": "deny"}`` with the id properly escaped."""
    return F.to_json(F.struct(feature_id.alias("id"), F.lit("deny").alias("grant_type")))

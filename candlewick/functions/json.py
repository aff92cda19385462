"""Strict decoding of JSON objects into typed fields.

Spark's ``from_json`` is lenient: it turns a number into text for a string
field, cannot tell a quoted number from a bare one, and stops reading at the end
of the first value, so trailing text goes unnoticed.  The trade contract needs the
JSON type of every field, so objects are parsed once into a struct of ``variant``
fields (bare ``NaN`` and ``Infinity`` count as numbers), and typed values and type
checks are read from the variants without parsing again.  The text is parsed as the
first element of a list that ends with a hash of the text, and only a list of exactly
these two counts.  That refuses text before or after the object, several objects and
single quotes, and a text cannot close the list itself, as it cannot hold its own hash.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field of the element that ends the parsed list.
_END = "hash of the text before"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("DOUBLE", "FLOAT")


def parse_as(text: Column, fields: str) -> Column:
    """Parse text into a struct of typed fields (``"name: type, ..."``); null unless it is one JSON object."""
    end = F.xxhash64(text)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), end.cast("string"), F.lit("}]")),
                         f"array<struct<{fields}, `{_END}`: bigint>>", {"allowSingleQuotes": "false"})
    # Named once in a lambda, so that the text is parsed once.
    return F.transform(F.array(listed), lambda found: F.when((F.size(found) == 2) & (found[1][_END] == end), found[0]))[0]


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse text into ``struct<field variant ...>``; null unless it is one JSON object."""
    return parse_as(text, ", ".join(f"`{f}`: variant" for f in fields))


def is_object(parsed: Column) -> Column:
    """The parsed text was a JSON object."""
    return parsed.isNotNull()


def json_type(v: Column) -> Column:
    """JSON type name of a variant field: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID, ..."""
    return F.schema_of_variant(v)


def is_present(v: Column) -> Column:
    """Field is present and not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def type_is_string(t: Column) -> Column:
    """A JSON type name (from :func:`json_type`) is a string; false when null."""
    return F.coalesce(t == F.lit("STRING"), F.lit(False))


def type_is_number(t: Column) -> Column:
    return F.coalesce(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def type_is_integer(t: Column) -> Column:
    """The type name is that of a JSON integer literal.

    Variants normalize numbers: ``1.0`` is stored as ``DECIMAL(1,0)`` while an
    integer literal that fits a long is ``BIGINT``.  A zero-scale decimal is
    therefore an integer literal only when it has too many digits for a long.
    """
    return F.coalesce(t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\((19|[2-9][0-9]|[1-9][0-9]{2,}),0\)$"),
                      F.lit(False))


def is_string(v: Column) -> Column:
    return type_is_string(json_type(v))


def is_number(v: Column) -> Column:
    return type_is_number(json_type(v))


def is_integer(v: Column) -> Column:
    """The field is a JSON integer literal (see :func:`type_is_integer`)."""
    return type_is_integer(json_type(v))


def as_string(v: Column) -> Column:
    """The field's text if it is a JSON string, else null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """The field as a double if it is a JSON number (NaN and Infinity included), else null."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_long(v: Column) -> Column:
    """The field as a long if it is a JSON integer that fits, else null."""
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))

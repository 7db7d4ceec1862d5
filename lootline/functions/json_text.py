"""Strict parsing of declared fields from flat JSON objects, entirely inside the JVM.

Keys match exactly, and duplicate keys resolve to the last value. A non-string value in a string field is
returned as its JSON text. An integer field is null unless it holds a 64-bit JSON integer.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    is_valid_utf8,
    lit,
    transform,
    when,
)

from lootline.functions.json_members import (
    STRICT_JSON_OPTIONS,
    integer_of,
    parse_values,
    text_of,
)

_CORRUPT_RECORD_COLUMN = "_misfit"
# Matches Spark's output for a value that is, or may contain, a float or negative zero.
_REFORMATTED_VALUE_PATTERN = (
    r'\A(?:[\[{]|(?:0|-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")\z)'
)


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    text = value.cast("string")
    return when(is_valid_utf8(text), text)


def is_json_object(text: Column) -> Column:
    """Check whether the text starts with a complete, well-formed JSON object."""
    return from_json(text, "map<string,string>", STRICT_JSON_OPTIONS).isNotNull()


def parse_declared_fields(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse the keys in ``field_types`` into a struct. Read it with :func:`declared_text` and :func:`declared_integer`."""
    schema = ", ".join(
        f"`{key}` {data_type}"
        for key, data_type in {**field_types, _CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    return from_json(
        text,
        schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def is_lossless_parse(parsed: Column, field_types: Mapping[str, str]) -> Column:
    """Check whether :func:`parse_declared_fields` preserved every field exactly, so none needs reparsing."""
    reformatted_flags = (
        parsed[key].rlike(_REFORMATTED_VALUE_PATTERN)
        for key, data_type in field_types.items()
        if data_type == "string"
    )
    return ~coalesce(
        reduce(or_, reformatted_flags, parsed[_CORRUPT_RECORD_COLUMN].isNotNull()),
        lit(False),
    )


def declared_text(parsed: Column, text: Column, key: str) -> Column:
    """Return a string field from the :func:`parse_declared_fields` result for ``text``.

    Spark normalizes the number ``1.50`` to ``1.5``, so the few values that may be affected are reparsed.
    """
    return when(
        parsed[key].rlike(_REFORMATTED_VALUE_PATTERN), extract_text_field(text, key)
    ).otherwise(parsed[key])


def extract_text_field(text: Column, key: str) -> Column:
    """Extract one field as a string; null if it is missing or null, or if the text is not a JSON object."""
    return transform(array(parse_values(text, [key])[key]), text_of)[0]


def declared_integer(parsed: Column, text: Column, key: str) -> Column:
    """Return an integer field from the :func:`parse_declared_fields` result for ``text``.

    When a key is duplicated and its last value is not an integer, Spark keeps the earlier value. The few
    records with a schema mismatch are therefore reparsed.
    """
    needs_reparse = parsed[_CORRUPT_RECORD_COLUMN].isNotNull() & parsed[key].isNotNull()
    return when(needs_reparse, integer_of(parse_values(text, [key])[key])).otherwise(
        parsed[key]
    )

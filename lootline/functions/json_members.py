"""Parse JSON objects with unknown keys, preserving the JSON type of each value.

Spark parses an object into a map of strings, where ``"12"`` and ``12`` are indistinguishable. Every key and string
is therefore prefixed with a space as a type marker. Spark would also normalize ``1.50`` to ``1.5``, so such numbers
are quoted without a marker. The parsed map keeps the markers; read it with the functions in this module.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    replace,
    substr,
    try_element_at,
    when,
)

from lootline.functions.columns import has_duplicates, keep_last_per_key

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_MARKER = " "
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_FLOAT_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,}\]])"
)
# Each match resumes where the previous one ended and consumes whole strings, so it cannot end inside a string.
_NEXT_FLOAT_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":,\[]++|[:,\[](?!\s*+{_FLOAT_PATTERN}))*+[:,\[]\s*+)({_FLOAT_PATTERN})'


def _add_type_markers(text: Column) -> Column:
    """Prefix JSON keys and strings with the type marker, and quote floats."""
    # A space after a closing quote is harmless, so strings only need regex matching when a quote is escaped.
    all_quotes_marked = replace(text, lit('"'), lit(f'"{_STRING_MARKER}'))
    opening_quotes_marked = regexp_replace(
        text, f'"{_STRING_BODY_PATTERN}"', f'"{_STRING_MARKER}$1"'
    )
    return (
        when(
            _may_contain_float(text),
            regexp_replace(opening_quotes_marked, _NEXT_FLOAT_PATTERN, '$1"$2"'),
        )
        .when(text.contains('\\"'), opening_quotes_marked)
        .otherwise(all_quotes_marked)
    )


def _may_contain_float(text: Column) -> Column:
    """Check whether JSON may contain a number Spark would normalize: one with a decimal point or exponent, or ``-0``."""
    return text.rlike(r"\d(?:[.eE][-+eE\d]++|(?<=-0))\s*+[,}\]]")


def parse_members(text: Column) -> Column:
    """Parse top-level members into a map that may have duplicate keys; null if the text is not a JSON object."""
    return from_json(_add_type_markers(text), "map<string,string>", STRICT_JSON_OPTIONS)


def parse_values(text: Column, keys: Sequence[str]) -> Column:
    """Parse the last value of each of ``keys`` into a struct. A cheaper equivalent of :func:`get_member`."""
    marked_fields, plain_fields = (
        ", ".join(f"`{name}`: string" for name in names)
        for names in (map(marked_key, keys), keys)
    )
    return from_json(
        _add_type_markers(text), f"struct<{marked_fields}>", STRICT_JSON_OPTIONS
    ).cast(f"struct<{plain_fields}>")


def deduplicate_members(members: Column) -> Column:
    """Deduplicate members by key, keeping the last value."""
    last_values = map_from_entries(keep_last_per_key(map_entries(members)))
    return when(has_duplicates(map_keys(members)), last_values).otherwise(members)


def marked_key(key: str) -> str:
    """Prefix a key with the type marker, as stored in the parsed map."""
    return _STRING_MARKER + key


def strip_marker(marked_text: Column) -> Column:
    """Remove the type marker from a map key or string value."""
    return substr(marked_text, lit(len(_STRING_MARKER) + 1))


def get_member(members: Column, key: str) -> Column:
    """Return a key's marked value for use with the functions below; null if it is missing or JSON null."""
    return try_element_at(members, lit(marked_key(key)))


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return value.startswith(_STRING_MARKER)


def integer_of(value: Column) -> Column:
    """Return the value as a bigint, or null if it is not a 64-bit JSON integer."""
    return when(~is_string(value), value.try_cast("bigint"))


def kind_of(value: Column) -> Column:
    """Return the value's JSON type: ``null``, ``string``, ``boolean``, ``nested``, ``bigint`` or ``double``."""
    return (
        when(value.isNull(), "null")
        .when(is_string(value), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(_is_nested(value), "nested")
        .when(integer_of(value).isNotNull(), "bigint")
        .otherwise("double")
    )


def text_of(value: Column) -> Column:
    """Return the decoded string, or the JSON text of any other value, preserving the original number formatting."""
    return (
        when(is_string(value), strip_marker(value))
        .when(
            _is_nested(value),
            regexp_replace(
                value,
                f'("){_STRING_MARKER}{_STRING_BODY_PATTERN}"|"([^"]++)"',
                "$1$2$1$3",
            ),
        )
        .otherwise(value)
    )


def _is_nested(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")

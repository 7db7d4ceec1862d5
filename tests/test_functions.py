"""Tests for timestamp, route and JSON column expressions. The malformed paths and JSON strings are synthetic."""

from datetime import date, datetime

from pyspark.sql.functions import col, split, struct, transform

from lootline.functions import clock, json_members, routes
from lootline.functions.columns import keep_last_per_key
from lootline.functions.json_text import (
    declared_text,
    parse_declared_fields,
    extract_text_field,
)
from lootline.sources.literals import create_literal_df
from tests.comparing import records


def evaluate(spark, inputs, *expressions):
    """Map each input string to its expression result, or to a tuple of results for multiple expressions."""
    input_df = create_literal_df(spark, [[text] for text in inputs], "text string")
    result_df = input_df.select(
        "text",
        *(expression.alias(f"result_{i}") for i, expression in enumerate(expressions)),
    )
    return {
        text: tuple(values) if len(values) > 1 else values[0]
        for text, *values in map(dict.values, records(result_df))
    }


def test_timestamp_strings_round_trip(spark):
    inputs = [
        "2025-03-09 02:30:00",
        "2025-03-03 23:59:59.5",
        "2025-03-03 00:00:00.001",
        "1969-12-31 23:59:59.999999",
    ]
    assert evaluate(
        spark, inputs, clock.format_timestamp(clock.parse_timestamp("text"))
    ) == {text: text for text in inputs}


def test_invalid_timestamp_strings_parse_to_null(spark):
    inputs = [
        None,
        "",
        "now",
        "2025-03-03",
        "2025-02-30 10:00:00",
        "2025-03-03T10:00:00",
        "2025-03-03 10:00:00+01:00",
    ]
    assert evaluate(spark, inputs, clock.parse_timestamp("text")) == dict.fromkeys(
        inputs
    )


def test_days_hours_and_weeks_are_utc(spark):
    timestamp = clock.parse_timestamp("text")
    day = clock.utc_date(timestamp)
    expected = {
        "2025-03-03 00:10:00": (
            date(2025, 3, 3),
            datetime(2025, 3, 3, 0),
            date(2025, 3, 3),
        ),
        "2025-03-02 23:59:59.999": (
            date(2025, 3, 2),
            datetime(2025, 3, 2, 23),
            date(2025, 2, 24),
        ),
        "1969-12-31 23:30:00": (
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23),
            date(1969, 12, 29),
        ),
    }
    assert (
        evaluate(spark, expected, day, clock.utc_hour(timestamp), clock.week_start(day))
        == expected
    )


def test_routes_require_full_path_match(spark):
    unmatched_paths = [
        None,
        "",
        "//",
        "/join_guild",
        "/join_guild/",
        "/join_guild/a/",
        "/join_guild//a",
        "/Join_guild/a",
    ]
    expected = {
        "/": ("default", None),
        "/purchase_a_sword/edge": ("purchase_sword", "edge"),
        "/purchase_a_shield/ \U0001f989\n": ("purchase_shield", " \U0001f989\n"),
        "/join_guild/leave_guild": ("join_guild", "leave_guild"),
        "/leave_guild/a%2Fb": ("leave_guild", "a%2Fb"),
        **dict.fromkeys(unmatched_paths, (None, None)),
    }
    event_type = routes.get_route_event_type(col("text"))
    assert (
        evaluate(
            spark,
            expected,
            event_type,
            routes.extract_route_argument(col("text"), event_type),
        )
        == expected
    )


def test_json_member_types_are_preserved(spark):
    expected = {
        '{"k": 12}': ("bigint", "12", 12),
        '{"k": "12"}': ("string", "12", None),
        '{"k": -9223372036854775808}': ("bigint", "-9223372036854775808", -(2**63)),
        '{"k": 9223372036854775808}': ("double", "9223372036854775808", None),
        '{"k": 12.0}': ("double", "12.0", None),
        '{"k": true}': ("boolean", "true", None),
        '{"k": "true"}': ("string", "true", None),
        '{"k": ""}': ("string", "", None),
        '{"k": " a "}': ("string", " a ", None),
        r'{"k": "a \" b\\"}': ("string", 'a " b\\', None),
        r'{"k": "a\u0022 b"}': ("string", 'a" b', None),
        '{"k": {"a": [" b", 1]}}': ("nested", '{"a":[" b",1]}', None),
        '{"k": 1, "j": 2, "k": "x"}': ("string", "x", None),
        '{"k": 1, "k": null}': ("null", None, None),
        '{"K": 1, " k": 1}': ("null", None, None),
    }
    value = json_members.get_member(
        json_members.deduplicate_members(json_members.parse_members(col("text"))), "k"
    )
    expressions = (
        extract(value)
        for extract in (
            json_members.kind_of,
            json_members.text_of,
            json_members.integer_of,
        )
    )
    assert evaluate(spark, expected, *expressions) == expected


def test_text_fields_preserve_number_formatting(spark):
    values = [
        "1.50",
        "1.5",
        "12345678.25",
        "1e999",
        "-1E+2",
        "-0",
        "0",
        '[1.50,{"a":-0.0,"b":":1.0,"},"",2e0]',
    ]
    expected = {
        rf'{{"j": "\":2.50,", "i": 0.10, "k": {value} }}': value for value in values
    }
    expected |= {
        '{"k": "1.50"}': "1.50",
        '{"k": "[1.50, 2]"}': "[1.50, 2]",
        '{"k": 1.0, "k":\n2.00}': "2.00",
    }
    expected |= dict.fromkeys(
        [
            '{"k": 01.5}',
            '{"k": 1.}',
            '{"k": 1e}',
            '{"k": 1.5, 2.5: 1}',
            '{"k": 1.5, "j": "',
        ]
    )
    expected |= dict.fromkeys(['{" k": "a"}', '{" k": 1.50}'])
    text = col("text")
    expressions = (
        declared_text(parse_declared_fields(text, {"k": "string"}), text, "k"),
        json_members.text_of(
            json_members.get_member(
                json_members.deduplicate_members(json_members.parse_members(text)), "k"
            )
        ),
        extract_text_field(text, "k"),
    )
    assert evaluate(spark, expected, *expressions) == {
        source: (value,) * 3 for source, value in expected.items()
    }


def test_large_object_with_decimals_is_parsed_without_truncation(spark):
    value = "[" + r'"a\"",1,' * 50_000 + "0.50," * 50_000 + "1]"
    text = f'{{"k": {value}}}'
    assert evaluate(spark, [text], extract_text_field(col("text"), "k")) == {
        text: value
    }


def test_parse_members_returns_null_for_invalid_or_non_object_json(spark):
    inputs = [
        None,
        "",
        "7",
        '"k"',
        '[{"k": 1}]',
        '{"k": 1',
        '{"k": "a}',
        "{'k': 1}",
        '{"k": NaN}',
        '{"k": 01}',
    ]
    assert evaluate(
        spark, inputs, json_members.parse_members(col("text"))
    ) == dict.fromkeys(inputs)


def test_long_string_with_many_escapes_is_parsed_without_truncation(spark):
    text = '{"k": "' + r"a\"" * 50_000 + '"}'
    value = json_members.get_member(json_members.parse_members(col("text")), "k")
    assert evaluate(spark, [text], json_members.text_of(value)) == {text: 'a"' * 50_000}


def test_keep_last_per_key_drops_earlier_duplicates(spark):
    entries = transform(
        split("text", ""),
        lambda letter, i: struct(letter.alias("key"), i.alias("position")),
    )
    assert evaluate(
        spark, ["abc", "abab", "aaa"], keep_last_per_key(entries)["position"]
    ) == {
        "abc": [0, 1, 2],
        "abab": [2, 3],
        "aaa": [2],
    }

"""Check physical plan properties whose performance impact is not measurable on small inputs."""

import re

import pytest

from lootline.operators.balance import DEFAULT_MIN_HOT_ROWS, MIN_HOT_ROWS
from lootline.plans.index import get_named_queries
from lootline.sources.topic import open_archived_topic


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def named_plan(spark, awkward_data, setting, plan_of):
    setting(MIN_HOT_ROWS, DEFAULT_MIN_HOT_ROWS)
    return lambda name: plan_of(get_named_queries()[name](spark, awkward_data))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("scan_messages", 0),
        ("extract_purchases", 0),
        ("distinct_players", 1),
        ("price_enrichment", 1),
        ("merge_event_headers", 1),
        ("reconcile_sword_purchases", 1),
        ("guild_member_counts", 1),
        ("guild_counter_audit", 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    named_plan, name, shuffles
):
    plan = named_plan(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("name", "detail"),
    [
        ("spend_by_player", "ReadSchema: struct<host:string,cost:bigint>"),
        ("route_requests", "ReadSchema: struct<request_id:bigint,url_path:string>"),
        ("guild_joins_by_player", "EqualTo(event_type,join_guild)"),
        ("guild_member_counts", "StringStartsWith(url_path,/join_guild/)"),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(named_plan, name, detail):
    assert detail in named_plan(name)


@pytest.mark.parametrize(
    "name", ["route_counts", "infer_event_schema", "validate_event_fields"]
)
def test_message_json_is_parsed_once(named_plan, name):
    assert named_plan(name).count("from_json(") == 1


def test_offset_range_is_pushed_down_to_scan(spark, awkward_data, plan_of):
    plan = plan_of(
        open_archived_topic(spark, awkward_data).read(after={0: 5}, through={0: 9})
    )
    assert "GreaterThan(msg_offset,5)" in plan
    assert "LessThanOrEqual(msg_offset,9)" in plan

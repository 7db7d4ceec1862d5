"""Test that named queries match their reference SQL and are idempotent."""

import pytest

from lootline.operators.balance import DEFAULT_MIN_HOT_ROWS, MIN_HOT_ROWS
from lootline.plans.index import get_named_queries, get_reference_sql, writes_tables
from tests.comparing import assert_results_equal, records, run_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
SORT_COLUMNS = {
    "purchases_by_player": ["num_purchases"],
    "spend_by_player": ["money_spent"],
    "most_purchased_items": ["num_purchases"],
    "current_guilds": ["guild_member_cnt"],
    "guild_joins_by_player": ["num_times"],
    "guild_leaves_by_player": ["num_times"],
    "peek_messages": ["msg_partition", "msg_offset"],
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize(
    ("data", "min_hot_rows"),
    [("awkward_data", 4), ("sample_data", DEFAULT_MIN_HOT_ROWS)],
)
def test_query_matches_reference_sql(spark, request, setting, data, min_hot_rows, name):
    """Compare each query with its reference SQL, both with and without hot-key splitting."""
    setting(MIN_HOT_ROWS, min_hot_rows)
    data_dir = request.getfixturevalue(data)
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(get_reference_sql(QUERIES[name]), data_dir)
    assert expected.num_rows > 0
    assert_results_equal(actual, expected)
    if name in SORT_COLUMNS:
        assert records(actual.select(SORT_COLUMNS[name])) == records(
            expected.select(SORT_COLUMNS[name])
        )


def test_purchases_sample_returns_five_source_rows(spark, sample_data):
    sample_rows = records(QUERIES["purchases_sample"](spark, sample_data))
    source_rows = records(run_sql("FROM landed_purchases", sample_data))
    assert len(sample_rows) == 5
    assert all(sample_rows.count(row) <= source_rows.count(row) for row in sample_rows)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if writes_tables(query)]
)
def test_rerun_in_same_warehouse_is_idempotent(
    spark, awkward_data, open_warehouse, setting, name
):
    setting(MIN_HOT_ROWS, DEFAULT_MIN_HOT_ROWS)
    setting("spark.sql.shuffle.partitions", 2)
    assert_results_equal(
        *(
            QUERIES[name](spark, awkward_data, open_warehouse()).toArrow()
            for _ in range(2)
        )
    )

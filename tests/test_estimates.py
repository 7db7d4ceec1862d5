"""Tests that approximate aggregations stay within tolerance of the exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_sketch_estimate, length, when

from lootline.analytics.sketches import MAX_TRACKED_ITEMS, find_heavy_hitters
from lootline.functions.distinct import build_hll_sketch
from lootline.plans import players, sales, streaming
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "truth"),
    [
        (players.approx_active_players, players.PLAYERS_BY_PERIOD_SQL),
        (streaming.stream_approx_guild_reach, streaming.GUILD_JOINERS_SQL),
    ],
    ids=["active players", "guild reach"],
)
def test_approx_distinct_player_counts_are_within_five_percent(
    spark, data, query, truth
):
    approx_rows = collect_sorted_rows(query(spark, data))
    exact_rows = collect_sorted_rows(run_sql(truth, data))
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    assert [row[-1] for row in approx_rows] == pytest.approx(
        [row[-1] for row in exact_rows], rel=0.05
    )


def test_hll_sketch_size_is_bounded_for_one_million_values(spark):
    sketch_df = spark.range(1_000_000).agg(build_hll_sketch("id").alias("sketch"))
    num_bytes, estimate = sketch_df.select(
        length("sketch"), hll_sketch_estimate("sketch")
    ).first()
    assert num_bytes < 17_000
    assert estimate == pytest.approx(1_000_000, rel=0.03)


def test_spend_percentiles_are_observed_values_within_rank_tolerance(spark, data):
    spend_by_week = (
        run_sql(sales.WEEKLY_SPEND_SQL, data).to_pandas().groupby("week_start").spent
    )
    estimates = collect_sorted_rows(sales.approx_spend_quantiles(spark, data))
    assert [row[:2] for row in estimates] == [
        (week, pct) for week in spend_by_week.groups for pct in (50, 90, 99)
    ]
    for week, pct, num_players, estimate in estimates:
        spend = spend_by_week.get_group(week)
        tolerance = 0.005 * num_players + 1
        assert num_players == len(spend)
        assert estimate in spend.values
        assert (
            (spend < estimate).sum() + 1 - tolerance
            <= num_players * pct / 100
            <= (spend <= estimate).sum() + tolerance
        )


def assert_heavy_hitters(estimates, values):
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    assert {value for value, count in counts.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for value, estimate in estimates.items():
        assert counts[value] >= 0.004 * total
        assert abs(estimate - counts[value]) <= 0.001 * total


def test_finds_heavy_hitters_in_request_log(spark, data):
    heavy_hitters = collect_sorted_rows(players.approx_heavy_hitters(spark, data))
    requests = run_sql("FROM api_requests", data)
    for column in ("host", "url_path"):
        assert_heavy_hitters(
            {
                value: count
                for dimension, value, count in heavy_hitters
                if dimension == column
            },
            requests[column].to_pylist(),
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1_000
    value = (
        when(bucket < 333, "third")
        .when(bucket < 338, "just in")
        .when(bucket < 341, "out")
        .otherwise(F.hex("id"))
    )
    df = spark.range(60 * MAX_TRACKED_ITEMS).select(value.alias("value"))
    estimates = dict(
        collect_sorted_rows(find_heavy_hitters(df, ["value"]).drop("dimension"))
    )
    assert_heavy_hitters(estimates, df.toArrow()["value"].to_pylist())

"""Test that each model beats its baseline on held-out data without data leakage. Metrics are recomputed in pandas."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lootline.models import buyers, demand, recommender, scripts, segments
from lootline.sources.tables import read_table, read_tables, table_path
from tests.awkward import PRICES
from tests.building import DAY, timestamp_at, make_purchase
from tests.comparing import assert_results_equal, collect_sorted_rows

ITEM_KEY_COLUMNS = ["category", "item_name"]


def read_pandas_table(data_dir, name):
    return pd.read_parquet(table_path(data_dir, name))


def with_days_ago(purchases_pdf):
    dates = pd.to_datetime(purchases_pdf.event_time.str[:10])
    return purchases_pdf.assign(day=dates, days_ago=(dates.max() - dates).dt.days)


def read_listed_purchases(data_dir):
    prices_pdf = read_pandas_table(data_dir, "item_prices")
    item_lookup_pdf = prices_pdf[ITEM_KEY_COLUMNS].assign(
        event_type="purchase_" + prices_pdf.category, item_type=prices_pdf.item_name
    )
    return read_pandas_table(data_dir, "landed_purchases").merge(item_lookup_pdf)


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def in_last_days(purchases_df, days):
    last_day = pd.Timestamp(purchases_df.agg(F.max("event_time")).first()[0]).date()
    return col("event_time") >= str(last_day - timedelta(days - 1))


def perturb_last_days(purchases_df, days):
    """Return the purchase history with different buyers, item mix and prices in the last `days` days."""
    is_recent = in_last_days(purchases_df, days)
    recent_shields_df = purchases_df.where(
        is_recent & (col("event_type") == "purchase_shield")
    )
    return purchases_df.where(~is_recent).union(
        recent_shields_df.withColumns({"host": lit("other"), "cost": lit(999)})
    )


def test_churn_model_matches_or_beats_idle_days_baseline(spark, large_data, warehouse):
    predictions_df = buyers.predict_churn(
        read_table(spark, large_data, "landed_purchases"), warehouse
    )
    result_pdf = predictions_df.toPandas().set_index("host")
    purchases_pdf = with_days_ago(
        read_pandas_table(large_data, "landed_purchases").dropna(subset="host")
    )
    assert dict(result_pdf.idle_days) == dict(
        purchases_pdf[purchases_pdf.days_ago >= 14].groupby("host").days_ago.min() - 13
    )
    assert list(result_pdf.churned) == list(
        ~result_pdf.index.isin(purchases_pdf[purchases_pdf.days_ago < 14].host)
    )
    assert result_pdf.churn_probability.between(0, 1).all()

    model_auc, baseline_auc = (
        compute_roc_auc(result_pdf[column], result_pdf.churned)
        for column in ("churn_probability", "idle_days")
    )
    metrics = warehouse.table("churn_model_quality").first()
    assert model_auc >= baseline_auc
    assert (metrics.model_value, metrics.baseline_value) == pytest.approx(
        (model_auc, baseline_auc)
    )


def test_spend_model_beats_constant_baseline(spark, large_data, warehouse):
    predictions_df = buyers.predict_spend(
        read_table(spark, large_data, "landed_purchases"), warehouse
    )
    result_pdf = predictions_df.toPandas().set_index("host")
    purchases_pdf = with_days_ago(
        read_pandas_table(large_data, "landed_purchases").dropna(subset="host")
    )
    holdout_spend = (
        purchases_pdf[(purchases_pdf.days_ago < 14) & (purchases_pdf.cost > 0)]
        .groupby("host")
        .cost.sum()
    )
    assert list(result_pdf.actual_spend) == list(
        holdout_spend.reindex(result_pdf.index, fill_value=0)
    )
    assert (result_pdf.predicted_spend >= 0).all()

    log_spend = np.log1p(result_pdf.actual_spend)
    msle = ((np.log1p(result_pdf.predicted_spend) - log_spend) ** 2).mean()
    assert msle <= 0.85 * log_spend.var(ddof=0)
    assert warehouse.table("spend_model_quality").first().model_value == pytest.approx(
        msle
    )


def test_saved_models_reproduce_evaluation_predictions(
    spark, sample_data, open_warehouse
):
    purchases_df = read_table(spark, sample_data, "landed_purchases")
    churn_df, spend_df = (
        predict(purchases_df, open_warehouse())
        for predict in (buyers.predict_churn, buyers.predict_spend)
    )
    scores_df = buyers.score_buyers(
        purchases_df.where(~in_last_days(purchases_df, 14)), open_warehouse()
    )
    assert_results_equal(
        scores_df, churn_df.join(spend_df, "host").select(*scores_df.columns)
    )


def test_recommender_beats_popularity_baseline(spark, large_data, warehouse):
    inputs = read_tables(spark, large_data, "landed_purchases", "item_prices")
    result_pdf = (
        recommender.recommend_items(*inputs, warehouse)
        .toPandas()
        .sort_values(["host", "place"])
    )
    purchases_pdf = with_days_ago(
        read_listed_purchases(large_data).dropna(subset="host")
    )
    for pdf in (result_pdf, purchases_pdf):
        pdf["item"] = list(zip(pdf.category, pdf.item_name))
    train_pdf = purchases_pdf[purchases_pdf.days_ago >= 14]
    train_items, purchased_items, recommended_items = (
        pdf.groupby("host").item.agg(set)
        for pdf in (train_pdf, purchases_pdf, result_pdf)
    )
    assert list(result_pdf.place) == [1, 2, 3, 4, 5] * len(train_items)
    assert all(
        len(recommended_items[host] - train_items[host]) == 5
        for host in train_items.index
    )
    assert result_pdf.groupby("host").score.is_monotonic_decreasing.all()

    popular_items = (
        train_pdf.groupby("item")
        .host.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    model_hits = sum(
        bool(recommended_items[host] & purchased_items[host])
        for host in train_items.index
    )
    baseline_hits = sum(
        bool(
            purchased_items[host]
            & set([i for i in popular_items if i not in train_items[host]][:5])
        )
        for host in train_items.index
    )
    metrics = warehouse.table("recommendations_quality").first()
    assert metrics.num_tested == sum(
        purchased_items[host] != train_items[host] for host in train_items.index
    )
    assert model_hits >= 1.1 * baseline_hits
    assert (metrics.model_value, metrics.baseline_value) == (model_hits, baseline_hits)


def test_recommendations_are_limited_to_unowned_listed_items(table_of, warehouse):
    ann_purchases = [
        make_purchase("ann", name, cost, 0, f"purchase_{category}")
        for name, category, cost in PRICES[:-2]
    ]
    purchases_df = table_of(
        "landed_purchases", [*ann_purchases, make_purchase("bob", "edge", 5, 20 * DAY)]
    )
    recommendations_df = recommender.recommend_items(
        purchases_df, table_of("item_prices", PRICES), warehouse
    )
    assert collect_sorted_rows(recommendations_df.select("host", "item_name")) == [
        ("ann", "unsold"),
        ("ann", "ward"),
    ]


def test_recommender_scales_to_large_price_list(table_of, warehouse):
    prices = [(f"item{i:04d}", "sword", 1) for i in range(5_000)]
    co_purchases = [
        make_purchase(f"p{n // 2}/{buyer_index}", name, 1)
        for n, (name, *_) in enumerate(prices)
        for buyer_index in range(2)
    ]
    history = [
        *co_purchases,
        make_purchase("ann", "item4998", 1),
        make_purchase("ann", "item4999", 1, 20 * DAY),
    ]
    inputs = table_of("landed_purchases", history), table_of("item_prices", prices)
    recommendations_df = recommender.recommend_items(*inputs, warehouse)
    assert recommendations_df.count() == 5 * 5_001
    assert collect_sorted_rows(
        recommendations_df.where("host = 'ann' AND score > 0").select(
            "place", "item_name"
        )
    ) == [(1, "item4999")]


@pytest.mark.parametrize(("days", "is_trained"), [(15, False), (22, True)])
def test_churn_model_reports_training_status_for_short_history(
    table_of, warehouse, days, is_trained
):
    history = [
        make_purchase(f"p{last_day}", "edge", 5, day * DAY)
        for last_day in range(days)
        for day in range(last_day + 1)
    ]
    buyers.predict_churn(table_of("landed_purchases", history), warehouse)
    for table in ("churn_model", "churn_model_quality"):
        assert collect_sorted_rows(
            warehouse.table(table).select("is_trained").distinct()
        ) == [(is_trained,)]


def test_demand_forecast_beats_previous_week_baseline(spark, large_data, warehouse):
    inputs = read_tables(spark, large_data, "landed_purchases", "item_prices")
    result_pdf = demand.forecast_demand(*inputs, warehouse).toPandas()
    purchases_pdf = with_days_ago(read_listed_purchases(large_data))
    daily_sales = purchases_pdf.groupby(
        [*ITEM_KEY_COLUMNS, purchases_pdf.day.dt.date]
    ).size()
    assert len(result_pdf) == 7 * len(read_pandas_table(large_data, "item_prices"))
    assert result_pdf.event_date.max() == purchases_pdf.day.max().date()
    for category, name, day, actual, week_before, forecast in result_pdf.itertuples(
        index=False
    ):
        assert [actual, week_before] == [
            daily_sales.get((category, name, day - timedelta(lag_days)), 0)
            for lag_days in (0, 7)
        ]
        assert forecast >= 0

    model_sse, baseline_sse = (
        ((result_pdf[column] - result_pdf.actual) ** 2).sum()
        for column in ("forecast", "week_before")
    )
    assert model_sse < baseline_sse
    assert warehouse.table("demand_model_quality").first().model_value == pytest.approx(
        model_sse
    )


@pytest.mark.parametrize(
    ("train", "days", "others", "prediction"),
    [
        (buyers.predict_churn, 14, [], ["host", "churn_probability"]),
        (buyers.predict_spend, 14, [], ["host", "predicted_spend"]),
        (recommender.recommend_items, 14, ["item_prices"], ["host", "place", "score"]),
        (
            demand.forecast_demand,
            7,
            ["item_prices"],
            [*ITEM_KEY_COLUMNS, "event_date", "forecast"],
        ),
    ],
)
def test_held_out_purchases_do_not_leak_into_model(
    spark, sample_data, warehouse, train, days, others, prediction
):
    purchases_df, *other_dfs = read_tables(
        spark, sample_data, "landed_purchases", *others
    )
    histories = (purchases_df, perturb_last_days(purchases_df, days))
    assert_results_equal(
        *(
            train(history_df, *other_dfs, warehouse).select(*prediction).toArrow()
            for history_df in histories
        )
    )


def test_script_detection_meets_auc_threshold_without_label_leakage(
    spark, large_data, open_warehouse
):
    requests_df, reviews_df = read_tables(
        spark, large_data, "api_requests", "player_reviews"
    )
    scores_df = scripts.detect_scripts(requests_df, reviews_df, open_warehouse())
    result_pdf = scores_df.toPandas()
    holdout_pdf = result_pdf[result_pdf.held_out]
    model_auc = compute_roc_auc(
        holdout_pdf.script_score, holdout_pdf.verdict.astype(bool)
    )
    assert sorted(result_pdf.host) == sorted(
        read_pandas_table(large_data, "api_requests").host.dropna().unique()
    )
    assert model_auc >= 0.85
    assert open_warehouse().table(
        "script_model_quality"
    ).first().model_value == pytest.approx(model_auc)

    flipped_reviews_df = reviews_df.withColumn(
        "is_scripted", col("is_scripted") != col("host").isin(list(holdout_pdf.host))
    )
    scripts.detect_scripts(requests_df, flipped_reviews_df, open_warehouse())
    assert_results_equal(
        scripts.score_hosts(requests_df, open_warehouse()),
        scores_df.select("host", "script_score"),
    )


def test_verdict_comes_from_latest_non_null_review(table_of):
    reviews = [
        (1, "ann", timestamp_at(0), True),
        (2, "ann", timestamp_at(0), False),
        (3, "ann", timestamp_at(9 * DAY), None),
        (4, "bob", timestamp_at(3 * DAY), True),
        (5, "cat", timestamp_at(3 * DAY - 1), True),
        (6, None, timestamp_at(0), True),
    ]
    verdicts_df = scripts.get_latest_verdicts(table_of("player_reviews", reviews))
    assert collect_sorted_rows(verdicts_df) == [
        ("ann", False, False),
        ("bob", True, True),
        ("cat", True, False),
    ]


def test_five_segments_explain_most_variance(spark, large_data, warehouse):
    inputs = read_tables(spark, large_data, "landed_purchases", "landed_guilds")
    result_pdf = (
        segments.segment_players(*inputs, warehouse)
        .toPandas()
        .set_index("host")
        .sort_index()
    )
    purchases_pdf = read_pandas_table(large_data, "landed_purchases")
    guild_events_pdf = read_pandas_table(large_data, "landed_guilds")
    action_counts = (
        guild_events_pdf[guild_events_pdf.event_type == action].groupby("host").size()
        for action in ("join_guild", "leave_guild")
    )
    spend_by_host = purchases_pdf.cost.clip(lower=0).groupby(purchases_pdf.host).sum()
    features_pdf = (
        pd.concat(
            [purchases_pdf.groupby("host").size(), spend_by_host, *action_counts],
            axis=1,
        )
        .reindex(result_pdf.index)
        .fillna(0)
    )
    assert set(result_pdf.index) == {*purchases_pdf.host, *guild_events_pdf.host} - {
        None
    }
    assert (result_pdf[list(segments.MEASURES)].values == features_pdf.values).all()

    log_features_pdf = np.log1p(features_pdf)
    scaled_pdf = (log_features_pdf - log_features_pdf.mean()) / log_features_pdf.std(
        ddof=0
    )
    within_cluster_sse = (
        (scaled_pdf - scaled_pdf.groupby(result_pdf.segment).transform("mean")) ** 2
    ).values.sum()
    assert within_cluster_sse <= 0.3 * (scaled_pdf**2).values.sum()
    centroids_pdf = (
        warehouse.table(segments.CENTROIDS_TABLE)
        .toPandas()
        .set_index("segment")
        .sort_index()
    )
    assert dict(centroids_pdf.pop("num_players")) == dict(
        result_pdf.segment.value_counts()
    )
    assert centroids_pdf.values == pytest.approx(
        scaled_pdf.groupby(result_pdf.segment).mean().values
    )
    assert list(centroids_pdf.index) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("costs", [[], [5, 5, 5], [5, 5, 90]])
def test_players_with_identical_features_share_segment(table_of, warehouse, costs):
    purchases_df = table_of(
        "landed_purchases",
        [make_purchase(f"p{n}", "edge", cost) for n, cost in enumerate(costs)],
    )
    segmented_df = segments.segment_players(
        purchases_df, table_of("landed_guilds", []), warehouse
    )
    pairs = set(collect_sorted_rows(segmented_df.select("money_spent", "segment")))
    assert len(pairs) == len({segment for _, segment in pairs}) == len(set(costs))

"""Queries that train models on a data directory and evaluate them on its most recent days."""

from pyspark.sql import DataFrame, SparkSession

from lootline.models import buyers, demand, recommender, scripts, segments
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import read_table, read_tables


def predict_buyer_churn(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each buyer's churn probability and actual churn label for the last two weeks."""
    warehouse = warehouse or Warehouse.scratch(spark, "churn")
    return buyers.predict_churn(
        read_table(spark, data_dir, "landed_purchases"), warehouse
    )


def predict_player_spend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each buyer's predicted and actual spend for the last two weeks."""
    warehouse = warehouse or Warehouse.scratch(spark, "spend")
    return buyers.predict_spend(
        read_table(spark, data_dir, "landed_purchases"), warehouse
    )


def buyer_outlook(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each buyer's churn probability and spend for the next two weeks using the saved models."""
    warehouse = warehouse or Warehouse.scratch(spark, "outlook")
    return buyers.score_buyers(
        read_table(spark, data_dir, "landed_purchases"), warehouse
    )


def recommend_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recommend five listed items per buyer, excluding items they purchased before the last two weeks."""
    warehouse = warehouse or Warehouse.scratch(spark, "recommender")
    inputs = read_tables(spark, data_dir, "landed_purchases", "item_prices")
    return recommender.recommend_items(*inputs, warehouse)


def segment_players(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster players into five segments by purchase and guild activity."""
    warehouse = warehouse or Warehouse.scratch(spark, "segments")
    inputs = read_tables(spark, data_dir, "landed_purchases", "landed_guilds")
    return segments.segment_players(*inputs, warehouse)


def detect_scripted_players(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score each host in the request log for scripted behavior, using moderator reviews as labels."""
    warehouse = warehouse or Warehouse.scratch(spark, "scripts")
    inputs = read_tables(spark, data_dir, "api_requests", "player_reviews")
    return scripts.detect_scripts(*inputs, warehouse)


def forecast_item_demand(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each listed item's forecast and actual daily purchases for the last week."""
    warehouse = warehouse or Warehouse.scratch(spark, "demand")
    inputs = read_tables(spark, data_dir, "landed_purchases", "item_prices")
    return demand.forecast_demand(*inputs, warehouse)

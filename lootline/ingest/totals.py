"""A table of purchase totals per player, updated incrementally from the topic without rereading history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import every, lit, some, when

from lootline.analytics.report import compute_player_totals
from lootline.functions.columns import saturating_sum
from lootline.ingest.events import PURCHASES, get_table_events
from lootline.sinks.warehouse import Warehouse
from lootline.sources.topic import Topic, get_latest_offsets, offsets_from_json

TOTALS_TABLE = "player_totals"


def seed_totals(history: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the totals table from historical purchases, unless it already exists."""
    if warehouse.current(TOTALS_TABLE) is None:
        initial_totals = compute_player_totals(history).withColumn(
            "merge_action", lit("unchanged")
        )
        warehouse.replace(TOTALS_TABLE, initial_totals, merged_offsets={})


def merge_new_purchases(topic: Topic, warehouse: Warehouse) -> DataFrame:
    """Upsert the topic's new purchases into the totals. ``merge_action`` records the outcome for each player.

    Rows and merged offsets are committed atomically, so no purchase is ever merged twice.
    """
    merged_offsets = offsets_from_json(
        warehouse.require(TOTALS_TABLE).notes["merged_offsets"]
    )
    end_offsets = get_latest_offsets(topic, merged_offsets)
    current_totals = warehouse.table(TOTALS_TABLE)
    if end_offsets == merged_offsets:
        return current_totals

    new_totals = compute_player_totals(
        get_table_events(
            topic.read(merged_offsets, end_offsets), PURCHASES, ["host", "cost"]
        )
    )
    combined = new_totals.withColumn("is_new", lit(True)).unionByName(
        current_totals.drop("merge_action").withColumn("is_new", lit(False))
    )
    action = (
        when(every("is_new"), "inserted")
        .when(some("is_new"), "updated")
        .otherwise("unchanged")
    )
    merged = combined.groupBy("host").agg(
        F.sum("num_purchases").alias("num_purchases"),
        saturating_sum("money_spent").alias("money_spent"),
        action.alias("merge_action"),
    )
    return warehouse.replace(TOTALS_TABLE, merged, merged_offsets=end_offsets)

"""Item analytics: sales rankings, co-purchase affinity, upgrade paths and price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lead,
    lit,
    struct,
    unix_date,
)

from lootline.analytics.activity import with_event_timestamp
from lootline.functions.clock import week_start
from lootline.functions.routes import ITEM_CATEGORIES
from lootline.operators.cooccurrence import count_common_members
from lootline.operators.ordered import OrderedGroups, drop_copies
from lootline.operators.ranking import top_n


def _filter_equipment_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.filter(
        col("event_type").isin(*ITEM_CATEGORIES) & col("item_type").isNotNull()
    )


def _filter_priced_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.filter(
        col("host").isNotNull() & col("item_type").isNotNull() & col("cost").isNotNull()
    )


def rank_items_by_week(purchases: DataFrame, limit: int = 3) -> DataFrame:
    """Rank each week's best-selling swords and shields, including their sales in the previous week."""
    previous_week_window = (
        Window.partitionBy("event_type", "item_type")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_sales = (
        with_event_timestamp(_filter_equipment_purchases(purchases))
        .groupBy(
            week_start("event_date").alias("week_start"), "event_type", "item_type"
        )
        .agg(count("*").alias("num_purchases"))
        .withColumn(
            "previous_purchases",
            coalesce(F.sum("num_purchases").over(previous_week_window), lit(0)),
        )
    )
    top_items = top_n(
        weekly_sales,
        limit,
        [desc("num_purchases"), "item_type"],
        within=["week_start", "event_type"],
    )
    return top_items.select(
        "week_start",
        "event_type",
        "place",
        "item_type",
        "num_purchases",
        "previous_purchases",
    )


def compute_item_pair_affinity(purchases: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Return item pairs with shared buyers and their lift, the ratio of observed to expected shared buyers."""
    priced_purchases = _filter_priced_purchases(purchases)
    total_buyers = priced_purchases.agg(count_distinct("host")).scalar()
    pairs = count_common_members(
        priced_purchases.select(
            col("item_type").alias("name"), col("host").alias("member")
        ),
        min_buyers,
    )
    lift = (
        col("shared").cast("double")
        * total_buyers
        / (col("size_a").cast("double") * col("size_b"))
    )
    return pairs.withColumn("lift", lift).toDF(
        "item_a", "item_b", "buyers_a", "buyers_b", "buyers_both", "lift"
    )


def item_upgrade_paths(purchases: DataFrame) -> DataFrame:
    """Count players' transitions from one sword or shield to another, with the average cost change."""
    keys = ["host", "event_type"]
    order_cols = ["event_time", "item_type", "cost"]
    purchase_history = OrderedGroups.by(
        _filter_priced_purchases(_filter_equipment_purchases(purchases)).select(
            *keys, *order_cols
        ),
        keys,
        order_cols,
        drop_copies,
    )
    return (
        purchase_history.with_previous("item_type", "cost")
        .rows.filter(col("previous.item_type") != col("item_type"))
        .groupBy(
            "event_type",
            col("previous.item_type").alias("from_item"),
            col("item_type").alias("to_item"),
        )
        .agg(
            count("*").alias("num_moves"),
            count_distinct("host").alias("num_players"),
            avg(col("cost").cast("double") - col("previous.cost")).alias(
                "avg_cost_change"
            ),
        )
    )


def build_price_history(purchases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each item's most frequent daily price, breaking ties by highest price.

    ``valid_from`` is inclusive. ``valid_until`` is exclusive, and null for the latest price.
    """
    item_keys = ["event_type", "item_type"]
    # The window input is pre-aggregated to one row per item and day.
    item_window = Window.partitionBy(*item_keys).orderBy("valid_from")
    return (
        with_event_timestamp(
            _filter_equipment_purchases(purchases).filter(col("cost").isNotNull())
        )
        .groupBy(*item_keys, col("event_date").alias("valid_from"), "cost")
        .count()
        .groupBy(*item_keys, "valid_from")
        .agg(F.max(struct("count", "cost"))["cost"].alias("cost"))
        .withColumn("is_new", ~col("cost").eqNullSafe(lag("cost").over(item_window)))
        .filter("is_new")
        .select(
            *item_keys,
            "cost",
            "valid_from",
            lead("valid_from").over(item_window).alias("valid_until")
        )
    )

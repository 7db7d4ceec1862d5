"""Forecast each listed item's daily purchases one week ahead.

A forecast is the item's level (an exponentially weighted average of its daily sales) times a weekday seasonality
factor shared by all items. Per-item weekday sales are too noisy to estimate seasonality separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    floor,
    get,
    lit,
    sequence,
    when,
)

from lootline.analytics.activity import join_purchases_to_items
from lootline.game.requests import ITEM_KEYS
from lootline.models.evaluation import report_quality, with_days_ago
from lootline.operators.lineage import checkpoint_eagerly
from lootline.sinks.warehouse import Warehouse

DEMAND_MODEL = "demand_model"
WEEK_DAYS = 7
WEEKLY_DECAY = 0.8


def _weekday_weights(history: DataFrame) -> list[float]:
    """Return the multipliers that convert an item's decayed sales to a forecast, indexed by ``days_ago`` modulo 7."""
    # Small enough to collect: one row per calendar day.
    sales = dict(history.groupBy("days_ago").agg(F.sum("sold")).collect())
    if not sales:
        return [0.0] * WEEK_DAYS
    days = range(WEEK_DAYS, max(sales) + 1)
    daily_mean = sum(sales.values()) / len(days)
    # Smooth each weekday with one average day as a prior, so an unobserved weekday gets a factor of 1.
    factors = [
        (1 + sum(sales.get(day, 0) for day in days[weekday::WEEK_DAYS]) / daily_mean)
        / (1 + len(days[weekday::WEEK_DAYS]))
        for weekday in range(WEEK_DAYS)
    ]
    exposure = sum(
        factors[day % WEEK_DAYS] * WEEKLY_DECAY ** (day // WEEK_DAYS) for day in days
    )
    return [factor / exposure for factor in factors]


def forecast_demand(
    purchases: DataFrame, prices: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return ``actual``, ``week_before`` and ``forecast`` for each listed item and day of the final (holdout) week."""
    days_ago, sold = col("days_ago"), col("sold")
    item_purchases = join_purchases_to_items(purchases, prices)
    daily = with_days_ago(
        item_purchases.groupBy(*ITEM_KEYS, "event_date").agg(count("*").alias("sold"))
    )
    is_history = days_ago >= WEEK_DAYS
    weights = lit(_weekday_weights(daily.filter(is_history)))

    sales_by_item = daily.groupBy(*ITEM_KEYS).agg(
        F.sum(
            when(
                is_history, sold * F.pow(lit(WEEKLY_DECAY), floor(days_ago / WEEK_DAYS))
            )
        ).alias("decayed"),
        array(
            *(F.sum(when(days_ago == day, sold)) for day in range(2 * WEEK_DAYS))
        ).alias("latest"),
    )
    forecasts = checkpoint_eagerly(
        prices.select(*ITEM_KEYS)
        .join(sales_by_item, list(ITEM_KEYS), "left")
        .withColumn("days_ago", explode(sequence(lit(0), lit(WEEK_DAYS - 1))))
        .select(
            *ITEM_KEYS,
            date_sub(daily.agg(F.max("event_date")).scalar(), days_ago).alias(
                "event_date"
            ),
            get("latest", days_ago).alias("actual"),
            get("latest", days_ago + WEEK_DAYS).alias("week_before"),
            (col("decayed") * get(weights, days_ago)).alias("forecast"),
        )
        .filter(col("event_date").isNotNull())
        .fillna(0)
    )
    errors = (
        F.sum((col(prediction_col) - col("actual")) ** 2)
        for prediction_col in ("forecast", "week_before")
    )
    num_tested, model_error, naive_error = forecasts.agg(count("*"), *errors).first()
    report_quality(
        warehouse,
        DEMAND_MODEL,
        "summed_squared_error",
        num_tested,
        model_error,
        week_before=naive_error,
    )
    return forecasts

"""Predict each buyer's churn and spend over the next two weeks.

Features are recency, frequency and monetary value (RFM) as of a cutoff date. The models are trained on a cutoff
two weeks before the holdout period, then applied as of the first holdout day. A shorter history is split in half
instead. If a model cannot be fitted, the saved model and its quality row are marked as untrained.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    every,
    expm1,
    greatest,
    lit,
    log1p,
    var_pop,
    when,
)

from lootline.analytics.activity import with_event_timestamp
from lootline.models.evaluation import area_under_roc, report_quality, with_days_ago
from lootline.models.linear import LinearModel, fit_linear
from lootline.operators.lineage import checkpoint_eagerly
from lootline.sinks.warehouse import Warehouse

HORIZON_DAYS = 14
CHURN_MODEL = "churn_model"
SPEND_MODEL = "spend_model"
FEATURES = (
    "log_idle_days",
    "log_tenure",
    "log_days_14",
    "log_days_28",
    "log_spend_14",
    "log_spend_28",
)

# Fallbacks for when the history is too short to train on: inactive buyers churn, and spend stays at its recent level.
_DEFAULT_CHURN_MODEL = LinearModel(-2.0, {"log_idle_days": 1.0})
_DEFAULT_SPEND_MODEL = LinearModel(0.0, {"log_spend_14": 1.0})


def daily_spend(purchases: DataFrame) -> DataFrame:
    """Return the amount ``spent`` per host and purchase date, with ``days_ago``."""
    valid_purchases = with_event_timestamp(purchases.filter(col("host").isNotNull()))
    return with_days_ago(
        valid_purchases.groupBy("host", "event_date").agg(
            F.sum(greatest("cost", lit(0))).alias("spent")
        )
    )


def buyers_as_of(daily: DataFrame, days_back: int) -> DataFrame:
    """Return point-in-time ``FEATURES`` and later outcomes for buyers seen before the last ``days_back`` days."""
    days_before_cutoff = col("days_ago") - days_back + 1
    is_before_cutoff = days_before_cutoff > 0

    def log_trailing_sum(days: int, value: Column) -> Column:
        return log1p(
            F.sum(when(days_before_cutoff.between(1, days), value).otherwise(0))
        )

    return (
        daily.groupBy("host")
        .agg(
            F.min(when(is_before_cutoff, days_before_cutoff)).alias("idle_days"),
            log1p(F.max(when(is_before_cutoff, days_before_cutoff))).alias(
                "log_tenure"
            ),
            *(
                log_trailing_sum(days, lit(1)).alias(f"log_days_{days}")
                for days in (14, 28)
            ),
            *(
                log_trailing_sum(days, col("spent")).alias(f"log_spend_{days}")
                for days in (14, 28)
            ),
            every(is_before_cutoff).alias("churned"),
            F.sum(when(is_before_cutoff, 0).otherwise(col("spent"))).alias(
                "actual_spend"
            ),
        )
        .filter(col("idle_days").isNotNull())
        .withColumn("log_idle_days", log1p("idle_days"))
    )


def _build_training_examples(daily: DataFrame) -> DataFrame:
    """Build labelled examples using only data from before the holdout period. Spend is scaled to two weeks."""
    history = daily.filter(col("days_ago") >= HORIZON_DAYS)
    (num_days,) = history.agg(F.max("days_ago") - HORIZON_DAYS + 1).first()
    horizon = min(max((num_days or 0) // 2, 1), HORIZON_DAYS)
    examples = buyers_as_of(history, HORIZON_DAYS + horizon)
    return examples.withColumn(
        "actual_spend", col("actual_spend") * (HORIZON_DAYS / horizon)
    )


def _train_churn(daily: DataFrame, warehouse: Warehouse) -> LinearModel:
    model = fit_linear(
        _build_training_examples(daily),
        FEATURES,
        col("churned"),
        "binomial",
        _DEFAULT_CHURN_MODEL,
    )
    model.save(warehouse, CHURN_MODEL)
    return model


def _train_spend(daily: DataFrame, warehouse: Warehouse) -> LinearModel:
    model = fit_linear(
        _build_training_examples(daily),
        FEATURES,
        log1p("actual_spend"),
        "gaussian",
        _DEFAULT_SPEND_MODEL,
    )
    model.save(warehouse, SPEND_MODEL)
    return model


def _predict_spend(model: LinearModel) -> Column:
    return expm1(greatest(model.value(), lit(0.0)))


def predict_churn(purchases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train and save ``CHURN_MODEL``, and return each buyer's probability of no purchase in the holdout period."""
    daily = daily_spend(purchases)
    model = _train_churn(daily, warehouse)
    probability = model.probability().alias("churn_probability")
    predictions = checkpoint_eagerly(
        buyers_as_of(daily, HORIZON_DAYS).select(
            "host", "idle_days", "churned", probability
        )
    )
    model_auc, baseline_auc = (
        area_under_roc(predictions, score_col, "churned")
        for score_col in ("churn_probability", "idle_days")
    )
    num_tested = predictions.count()
    report_quality(
        warehouse,
        CHURN_MODEL,
        "area_under_roc",
        num_tested,
        model_auc,
        model.is_trained,
        idle_days=baseline_auc,
    )
    return predictions


def predict_spend(purchases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train and save ``SPEND_MODEL``, and return each buyer's predicted spend in the holdout period."""
    daily = daily_spend(purchases)
    log_actual = log1p("actual_spend")
    model = _train_spend(daily, warehouse)
    predicted_spend = _predict_spend(model).alias("predicted_spend")
    predictions = checkpoint_eagerly(
        buyers_as_of(daily, HORIZON_DAYS).select(
            "host", "actual_spend", predicted_spend
        )
    )
    squared_error = (log1p("predicted_spend") - log_actual) ** 2
    num_tested, msle, variance = predictions.agg(
        count("*"), avg(squared_error), var_pop(log_actual)
    ).first()
    metric = "mean_squared_log_error"
    report_quality(
        warehouse,
        SPEND_MODEL,
        metric,
        num_tested,
        msle,
        model.is_trained,
        best_constant=variance,
    )
    return predictions


def score_buyers(purchases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score every buyer for the two weeks after the latest purchase date, training any model not yet saved."""
    daily = daily_spend(purchases)
    churn_model, spend_model = (
        (
            LinearModel.load(warehouse, name)
            if warehouse.current(name)
            else train(daily, warehouse)
        )
        for name, train in [(CHURN_MODEL, _train_churn), (SPEND_MODEL, _train_spend)]
    )
    return buyers_as_of(daily, 0).select(
        "host",
        "idle_days",
        churn_model.probability().alias("churn_probability"),
        _predict_spend(spend_model).alias("predicted_spend"),
    )

"""Helpers for time-based holdout splits and model quality reporting."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from lootline.operators.lineage import checkpoint_eagerly
from lootline.sinks.warehouse import Warehouse
from lootline.sources.literals import create_literal_df


def with_days_ago(daily: DataFrame) -> DataFrame:
    """Checkpoint daily aggregates and add ``days_ago``, which is 0 on the latest ``event_date``."""
    daily = checkpoint_eagerly(daily)
    (last_day,) = daily.agg(F.max(unix_date("event_date"))).first()
    return daily.withColumn(
        "days_ago", lit(last_day).cast("int") - unix_date("event_date")
    )


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute ROC AUC, counting ties as half. Return None unless both classes are present."""
    scored = df.select(
        col(score_col).cast("double").alias("score"),
        col(label_col).cast("double").alias("label"),
    )
    if not scored.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        scored
    )


def report_quality(
    warehouse: Warehouse,
    model: str,
    metric: str,
    num_tested: int,
    value: float | None,
    is_trained: bool = True,
    **baselines: float | None,
) -> None:
    """Overwrite the ``<model>_quality`` table with the holdout ``metric`` of the model and each named baseline."""
    rows = [
        (metric, num_tested, value, baseline, baseline_value, is_trained)
        for baseline, baseline_value in baselines.items()
    ]
    schema = "metric string, num_tested bigint, model_value double, baseline string, baseline_value double"
    warehouse.replace(
        f"{model}_quality",
        create_literal_df(warehouse.spark, rows, f"{schema}, is_trained boolean"),
    )

"""Cluster players into segments by purchase and guild activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from lootline.analytics.activity import get_player_activity
from lootline.functions.routes import JOIN_GUILD, LEAVE_GUILD
from lootline.operators.lineage import checkpoint_eagerly
from lootline.sinks.warehouse import Warehouse
from lootline.sources.literals import create_literal_df

MEASURES = ("num_purchases", "money_spent", "num_joins", "num_leaves")
SCALING_TABLE = "segment_scaling"
CENTROIDS_TABLE = "segment_centres"
_SEED = 1


def player_measures(purchases: DataFrame, guilds: DataFrame) -> DataFrame:
    """Aggregate ``MEASURES`` per ``host``."""
    return (
        get_player_activity(purchases, guilds)
        .groupBy("host")
        .agg(
            count_if("is_purchase").alias("num_purchases"),
            F.sum(greatest("cost", lit(0))).alias("money_spent"),
            count_if(col("guild_event") == JOIN_GUILD).alias("num_joins"),
            count_if(col("guild_event") == LEAVE_GUILD).alias("num_leaves"),
        )
    )


def _mean_and_deviation(values: Column) -> Column:
    return array(
        avg(values),
        when(F.min(values) < F.max(values), stddev_pop(values)).otherwise(0.0),
    )


def segment_players(
    purchases: DataFrame, guilds: DataFrame, warehouse: Warehouse, num_segments: int = 5
) -> DataFrame:
    """Return each player's measures and ``segment``, assigned by k-means on the standardised log measures.

    Also writes ``SCALING_TABLE`` and ``CENTROIDS_TABLE``, which are enough to assign a new player to a segment.
    """
    players = checkpoint_eagerly(player_measures(purchases, guilds))
    stats = players.agg(
        *(_mean_and_deviation(log1p(name)) for name in MEASURES)
    ).first()
    scaling = [
        (name, mean, stddev)
        for name, (mean, stddev) in zip(MEASURES, stats, strict=True)
    ]
    scaled = {
        name: (log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in scaling
    }

    features = players.withColumn("point", array_to_vector(array(*scaled.values())))
    if players.isEmpty():
        clustered = features.withColumn("segment", lit(0))
    else:
        # The block solver fails if there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_segments,
            featuresCol="point",
            predictionCol="segment",
            seed=_SEED,
            tol=1e-2,
            solver="row",
        )
        clustered = kmeans.fit(features).transform(features)

    centroid_cols = (
        avg(value).alias(f"scaled_{name}") for name, value in scaled.items()
    )
    warehouse.replace(
        CENTROIDS_TABLE,
        clustered.groupBy("segment").agg(
            count("*").alias("num_players"), *centroid_cols
        ),
    )
    warehouse.replace(
        SCALING_TABLE,
        create_literal_df(
            warehouse.spark, scaling, "measure string, mean double, deviation double"
        ),
    )
    return clustered.drop("point")

"""Item-based collaborative filtering that recommends listed items a buyer does not own yet.

The model is a table of each item's nearest neighbours by cosine similarity of their buyer sets (Deshpande and Karypis,
"Item-Based Top-N Recommendation Algorithms", TOIS 2004). A buyer's score for an item is the weighted sum of its
similarities to the items they own. Training and scoring use joins and aggregations, so they scale to any catalogue size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    stack,
    when,
)

from lootline.analytics.activity import join_purchases_to_items
from lootline.game.requests import ITEM_KEYS
from lootline.models.evaluation import report_quality, with_days_ago
from lootline.operators.cooccurrence import count_common_members
from lootline.operators.joins import lookup_join, semi_join, anti_join
from lootline.operators.lineage import checkpoint_eagerly, materialise
from lootline.operators.ordered import OrderedGroups
from lootline.operators.ranking import top_n
from lootline.operators.stacking import union_with_label, union_all
from lootline.sinks.warehouse import Warehouse

HELD_OUT_DAYS = 14
RECOMMENDATIONS = "recommendations"
NEIGHBOURS = 20

_MIN_COMMON_BUYERS = 2


def _build_purchase_history(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the training-period ``strength`` per buyer and item; null if first bought in the holdout period."""
    item_purchases = join_purchases_to_items(
        purchases.filter(col("host").isNotNull()), prices.select(*ITEM_KEYS)
    )
    train_count = F.sum(when(col("days_ago") >= HELD_OUT_DAYS, col("count")))
    daily_counts = with_days_ago(
        item_purchases.groupBy("host", *ITEM_KEYS, "event_date").count()
    )
    return daily_counts.groupBy("host", *ITEM_KEYS).agg(
        log1p(train_count).alias("strength")
    )


def _rank_by_popularity(history: DataFrame, prices: DataFrame) -> DataFrame:
    """Rank the listed items by descending buyer count, storing the 1-based rank in ``item``."""
    popularity = (
        union_all([history, prices.select(*ITEM_KEYS)])
        .groupBy(*ITEM_KEYS)
        .agg((-count("strength")).alias("fewer"))
    )
    return (
        OrderedGroups.by(popularity, [], ["fewer", *ITEM_KEYS])
        .running_sum(item=lit(1))
        .rows.drop("fewer")
    )


def _similar_items(owned: DataFrame) -> DataFrame:
    """Return the top ``NEIGHBOURS`` ``similar`` items per ``item``, with the cosine similarity as ``weight``."""
    pairs = count_common_members(
        owned.select(col("item").alias("name"), col("host").alias("member")),
        _MIN_COMMON_BUYERS,
    )
    similarity = col("shared") / sqrt(col("size_a").cast("double") * col("size_b"))
    both_directions = stack(lit(2), "name_a", "name_b", "name_b", "name_a").alias(
        "item", "similar"
    )
    neighbours = pairs.select(both_directions, similarity.alias("weight"))
    return top_n(
        neighbours, NEIGHBOURS, [desc("weight"), "similar"], within=["item"]
    ).drop("place")


def _popular_unowned_items(owned: DataFrame, num_items: int, places: int) -> DataFrame:
    """Return each buyer's most popular unowned items. With n items owned, only the top n + places can qualify."""
    max_rank = least(count("*") + places, lit(num_items))
    candidates = owned.groupBy("host").agg(
        explode(sequence(lit(1), max_rank)).alias("item")
    )
    return top_n(
        anti_join(candidates, owned.select("host", "item")),
        places,
        ["item"],
        within=["host"],
    ).drop("place")


def _top_recommendations(
    owned: DataFrame, similar: DataFrame, popular: DataFrame, places: int
) -> DataFrame:
    """Return each buyer's top unowned items by ``score``, using popularity as the fallback and tie-breaker."""
    # Decimal sums are order-independent, which keeps ties deterministic across runs.
    vote = (col("strength") * col("weight")).cast("decimal(18,12)").alias("vote")
    votes = lookup_join(owned, similar, ["item"], "inner").select(
        "host", col("similar").alias("item"), vote
    )
    score = coalesce(F.sum("vote").cast("double"), lit(0.0)).alias("score")
    scores = (
        union_all([votes, popular, owned])
        .groupBy("host", "item")
        .agg(score, count("strength").alias("owns"))
    )
    return top_n(
        scores.filter(col("owns") == 0),
        places,
        [desc("score"), "item"],
        within=["host"],
    )


def recommend_items(
    purchases: DataFrame, prices: DataFrame, warehouse: Warehouse, places: int = 5
) -> DataFrame:
    """Train on purchases before the holdout period, write ``places`` recommendations per buyer and report hits.

    A hit is a buyer who later bought a recommended item. The baseline recommends the items with the most buyers.
    """
    history = _build_purchase_history(purchases, prices)
    items = materialise(_rank_by_popularity(history, prices), "items")
    history = checkpoint_eagerly(
        lookup_join(history, items, ITEM_KEYS, "inner").drop(*ITEM_KEYS)
    )
    owned = history.filter("strength IS NOT NULL")
    held_out = history.filter("strength IS NULL").drop("strength")
    popular = checkpoint_eagerly(_popular_unowned_items(owned, items.count(), places))
    recommendations = checkpoint_eagerly(
        _top_recommendations(owned, _similar_items(owned), popular, places)
    )

    test_purchases = semi_join(held_out, owned.select("host"))
    offers = union_with_label(
        {"any": test_purchases, "best": recommendations, "popular": popular}, "offer"
    )
    hits = dict(
        semi_join(offers, held_out)
        .groupBy("offer")
        .agg(count_distinct("host"))
        .collect()
    )
    num_test_buyers, model_hits, baseline_hits = (
        hits.get(offer, 0) for offer in ("any", "best", "popular")
    )
    report_quality(
        warehouse,
        RECOMMENDATIONS,
        "hits",
        num_test_buyers,
        model_hits,
        most_bought=baseline_hits,
    )
    return warehouse.replace(
        RECOMMENDATIONS,
        lookup_join(recommendations, items, ["item"]).select(
            "host", "place", *ITEM_KEYS, "score"
        ),
    )

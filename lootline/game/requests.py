"""Routing and pricing of logged requests.

The log may contain duplicate requests. Duplicates are identical in every column, so each function selects only
the columns it needs and then deduplicates, which Spark does map-side first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    left,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    substr,
    trim,
)

from lootline.functions.routes import (
    ITEM_CATEGORIES,
    matches_route,
    get_item_category,
    extract_route_argument,
    get_route_event_type,
)
from lootline.operators.joins import lookup_join

ITEM_KEYS = ("category", "item_name")


def with_route(requests: DataFrame) -> DataFrame:
    """Add ``event_type`` and ``route_arg``; both are null if the path matches no route."""
    path = col("url_path")
    routed = requests.withColumn("event_type", get_route_event_type(path))
    return routed.withColumn(
        "route_arg", extract_route_argument(path, col("event_type"))
    )


def route_requests(requests: DataFrame) -> DataFrame:
    """Return the event type and route argument of each distinct request."""
    return with_route(requests.select("request_id", "url_path").distinct()).drop(
        "url_path"
    )


def get_purchase_requests(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``request_id``, ``extra_columns``, ``category`` and ``item_name`` of purchases, keeping duplicates."""
    purchases = with_route(
        requests.filter(matches_route(col("url_path"), *ITEM_CATEGORIES))
    )
    category = get_item_category(col("event_type"))
    return purchases.select(
        "request_id",
        *extra_columns,
        category.alias("category"),
        col("route_arg").alias("item_name")
    )


def with_price(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``cost``: the list price for an exact match on ``category`` and ``item_name``, or null if unmatched."""
    return lookup_join(purchases, prices.select(*ITEM_KEYS, "cost"), ITEM_KEYS)


def price_purchases(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each distinct purchase request with its buyer and price, including purchases of unlisted items."""
    return with_price(get_purchase_requests(requests, "host").distinct(), prices)


def find_unknown_items(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate demand for items missing from the price list, flagging names listed in the other category."""
    unlisted = lookup_join(
        get_purchase_requests(requests, "host", "ts"),
        prices.select(*ITEM_KEYS),
        ITEM_KEYS,
        "left_anti",
    )
    demand = (
        unlisted.distinct()
        .groupBy(*ITEM_KEYS)
        .agg(
            count("*").alias("num_requests"),
            count_distinct("host").alias("num_players"),
            F.min("ts").alias("first_requested"),
        )
    )
    listed_names = prices.select(
        "item_name", lit(True).alias("in_other_category")
    ).distinct()
    return demand.join(listed_names, "item_name", "left").select(
        *demand.columns, col("in_other_category").isNotNull().alias("in_other_category")
    )


def find_misspelled_items(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Fuzzy-match unlisted item names to the price list and compute what those purchases would have cost.

    Names match if their edit distance is at most 1, ignoring case and surrounding spaces. Such names are equal
    after deleting at most one character from each, so candidates come from an equi-join on deletion variants.
    The closest listed name is chosen, with ties going to the lexicographically smallest.
    """
    listed = prices.select("category", col("item_name").alias("meant_item"), "cost")
    max_name_length = listed.agg(F.max(length(_normalize_name("meant_item")))).scalar()
    demand = (
        lookup_join(
            get_purchase_requests(requests),
            prices.select(*ITEM_KEYS),
            ITEM_KEYS,
            "left_anti",
        )
        .groupBy(*ITEM_KEYS)
        .agg(count_distinct("request_id").alias("num_requests"))
        .filter(length(_normalize_name("item_name")) <= max_name_length + 1)
    )
    return (
        lookup_join(
            _with_deletion_variants(demand, "item_name"),
            _with_deletion_variants(listed, "meant_item"),
            ["category", "form"],
            "inner",
        )
        .withColumn(
            "distance",
            levenshtein(_normalize_name("item_name"), _normalize_name("meant_item")),
        )
        .filter(col("distance") <= 1)
        .groupBy(*demand.columns)
        .agg(F.min(struct("distance", "meant_item", "cost")).alias("best"))
        .select(
            *demand.columns,
            "best.meant_item",
            (col("num_requests") * col("best.cost")).alias("uncharged")
        )
    )


def _normalize_name(column: str) -> Column:
    return lower(trim(column))


def _with_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Explode into one row per ``form``: the normalized ``column`` and each of its single-character deletions."""
    normalized = _normalize_name(column)
    delete_index = col("_cut")
    exploded = df.withColumn("_cut", explode(sequence(lit(0), length(normalized))))
    return exploded.withColumn(
        "form",
        concat(left(normalized, delete_index), substr(normalized, delete_index + 2)),
    ).drop("_cut")

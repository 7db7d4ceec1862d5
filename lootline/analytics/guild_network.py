"""Guild graph analytics based on shared players and player transitions between guilds."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from lootline.analytics.activity import get_guild_actions, with_event_timestamp
from lootline.functions.clock import DAY, elapsed_micros
from lootline.operators.graph import connected_components, pagerank
from lootline.operators.joins import lookup_join
from lootline.operators.ordered import OrderedGroups, drop_copies
from lootline.operators.overlap import find_overlapping_sets

MIN_SHARED_PLAYERS = 2


def _get_guild_joins(guilds: DataFrame) -> DataFrame:
    return get_guild_actions(guilds).filter("is_join").drop("is_join")


def _get_guild_nodes(guilds: DataFrame) -> DataFrame:
    return _get_guild_joins(guilds).select(col("guild_name").alias("node")).distinct()


def count_guild_switches(guilds: DataFrame, max_gap_micros: int = DAY) -> DataFrame:
    """Count switches (leaving one guild, then directly joining another) and distinct players per guild pair."""
    order_cols = ["at", "is_join", "guild_name"]
    actions = with_event_timestamp(get_guild_actions(guilds)).select(
        "host", *order_cols
    )
    return (
        OrderedGroups.by(actions, ["host"], order_cols, drop_copies)
        .with_previous(*order_cols)
        .rows.filter(col("is_join") & ~col("previous.is_join"))
        .filter(
            (col("guild_name") != col("previous.guild_name"))
            & (elapsed_micros("previous.at", "at") <= max_gap_micros)
        )
        .groupBy(
            col("previous.guild_name").alias("from_guild"),
            col("guild_name").alias("to_guild"),
        )
        .agg(
            count("*").alias("num_switches"),
            count_distinct("host").alias("num_players"),
        )
    )


def compute_guild_similarity(
    guilds: DataFrame, min_similarity: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return guild pairs whose player sets have a Jaccard similarity of at least ``min_similarity``."""
    rosters = _get_guild_joins(guilds).select(
        col("guild_name").alias("name"), col("host").alias("member")
    )
    return find_overlapping_sets(rosters, MIN_SHARED_PLAYERS, min_similarity).select(
        col("name_a").alias("guild_a"),
        col("name_b").alias("guild_b"),
        col("shared").alias("shared_players"),
        (col("shared") / (col("size_a") + col("size_b") - col("shared"))).alias(
            "similarity"
        ),
    )


def find_guild_communities(
    guilds: DataFrame, min_similarity: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Find the connected components of the guild similarity graph, each labelled with its first guild by name."""
    edges = compute_guild_similarity(guilds, min_similarity).select(
        col("guild_a").alias("low"), col("guild_b").alias("high")
    )
    components = connected_components(_get_guild_nodes(guilds), edges).toDF(
        "guild_name", "community"
    )
    community_sizes = components.groupBy("community").agg(
        count("*").alias("community_size")
    )
    return lookup_join(components, community_sizes, ["community"], "inner")


def compute_guild_pagerank(guilds: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute guild PageRank, with edges from each guild a player joins to the next, weighted by distinct players."""
    edges = (
        OrderedGroups.by(
            _get_guild_joins(guilds),
            ["host"],
            ["event_time", "guild_name"],
            drop_copies,
        )
        .with_previous("guild_name")
        .rows.filter(col("guild_name") != col("previous.guild_name"))
        .groupBy(
            col("previous.guild_name").alias("source"),
            col("guild_name").alias("target"),
        )
        .agg(count_distinct("host").alias("weight"))
    )
    return pagerank(_get_guild_nodes(guilds), edges, iterations).toDF(
        "guild_name", "prestige"
    )

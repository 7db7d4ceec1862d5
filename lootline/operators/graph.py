"""Graph algorithms built from joins and aggregations. No step collects a node's full adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from lootline.operators.joins import lookup_join
from lootline.operators.lineage import delete_materialised, materialise
from lootline.sources.literals import create_literal_df

_ITERATIONS_PER_WRITE = 5


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in that component.

    ``edges`` has the columns ``low`` < ``high``. Large-star and small-star steps (Kiveris et al., SoCC 2014)
    alternate until every component is a star, which takes about log n iterations even for a chain.
    """
    edges = materialise(edges.select("high", "low"), "links")
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialise(_small_star(_large_star(edges)), "links")
        delete_materialised(previous_edges)
    roots = edges.select(col("high").alias("node"), "low")
    return nodes.join(roots, "node", "left").select(
        "node", coalesce("low", "node").alias("component")
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if it has one."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` per ``node`` after ``iterations`` steps over ``edges`` (source, target, weight).

    Scores start uniform and always sum to 1: a dangling node distributes its score across all nodes.

    A score is the sum of incoming contributions plus a base common to all nodes: a uniform share of the mass
    not propagated along edges. The base is stored as the amount of a null sentinel node, so each iteration
    is a single join and aggregation, with no separate action to sum all scores.
    """
    nodes = materialise(nodes.select("node"), "nodes")
    uniform_share = 1 / max(nodes.count(), 1)
    transitions = materialise(
        _transition_rates(edges, damping, uniform_share), "transfers"
    )
    initial_amounts = create_literal_df(
        nodes.sparkSession,
        [(None, uniform_share)],
        f"{nodes.schema.toNullable().toDDL()}, amount double",
    )

    amounts, materialised = initial_amounts, []
    for remaining in reversed(range(iterations)):
        contributions = lookup_join(transitions, amounts, ["node"], "inner").select(
            "target", col("amount") * col("rate")
        )
        amounts = (
            initial_amounts.union(contributions)
            .groupBy("node")
            .agg(F.sum("amount").alias("amount"))
        )
        if remaining % _ITERATIONS_PER_WRITE == 0:
            amounts = materialise(amounts, "amounts")
            delete_materialised(*materialised)
            materialised = [amounts]
    delete_materialised(transitions)
    base_score = amounts.filter(col("node").isNull()).select("amount").scalar()
    return nodes.join(amounts, "node", "left").select(
        "node", (coalesce("amount", lit(0.0)) + base_score).alias("score")
    )


def _transition_rates(
    edges: DataFrame, damping: float, uniform_share: float
) -> DataFrame:
    """Return the transition ``rate`` from each ``node`` to each ``target``, where null stands for the base score.

    The base propagates along every edge, and all propagated mass is subtracted from the next base. Those
    rates are derived from the cube subtotals of the per-edge rates.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    return (
        lookup_join(edges, out_weights, ["source"], "inner")
        .withColumnRenamed("source", "node")
        .cube("node", "target")
        .agg(F.sum(damping * col("weight") / col("outflow")).alias("rate"))
        .withColumn(
            "rate",
            col("rate") * when(col("target").isNull(), -uniform_share).otherwise(1),
        )
    )

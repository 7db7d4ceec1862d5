"""An exact set-similarity join with prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

Pairing all sets that share a member is quadratic in the member's *degree* (the number of sets containing it),
and one gateway host may be in every set. But a set that needs k shared members still overlaps each of its matches
after any k - 1 of its members are removed. So every set puts its highest-degree members in a *suffix* (tail) and
generates candidates from the remaining *prefix* (head) alone. Suffixes are only probed to complete candidates' counts.

A set needs more shared members to match a larger set than a smaller one. It is therefore split twice:
once for the pairs in which it is the ``small`` set, and once for those in which it is the ``large`` one.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lootline.operators.joins import lookup_join, semi_join
from lootline.operators.lineage import checkpoint_eagerly

SETS_PER_TILE = 256


def find_overlapping_sets(
    memberships: DataFrame,
    min_shared: int,
    min_similarity: Fraction = Fraction(0),
    tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Return all set pairs with at least ``min_shared`` common members and ``min_similarity`` Jaccard similarity.

    ``memberships`` has non-null columns ``name`` and ``member``, and may contain duplicates. The result has
    ``name_a`` < ``name_b``, ``size_a``, ``size_b`` and ``shared``.
    """

    def has_min_overlap(shared: Column) -> Column:
        return _meets_thresholds(
            shared,
            min_shared,
            min_similarity,
            col("small.size") + col("large.size") - shared,
        )

    members = _split_members(memberships, min_shared, min_similarity)

    # Any common member that is not in both prefixes is in the suffix of the set with the lower cutoff.
    small_has_lower_cutoff = col("small.cutoff") <= col("large.cutoff")
    lower_set = when(small_has_lower_cutoff, col("small")).otherwise(col("large"))
    higher_set = when(small_has_lower_cutoff, col("large")).otherwise(col("small"))
    candidates = (
        _generate_candidate_pairs(members, tile)
        .filter(has_min_overlap(col("small.size")))
        .groupBy("small", "large")
        .agg(F.count("*").alias("in_heads"))
        .filter(has_min_overlap(col("in_heads") + lower_set["tail_size"]))
        .withColumns({"lower": lower_set["name"], "higher": higher_set["name"]})
    )
    suffixes = members.filter(~_in_prefix("small")).select(
        col("small.name").alias("lower"), "member", "degree"
    )
    probes = lookup_join(suffixes, candidates, ["lower"], "inner").filter(
        col("degree") > lower_set["cutoff"]
    )
    suffix_matches = semi_join(
        probes, members.select(col("small.name").alias("higher"), "member")
    )
    return (
        candidates.select("small", "large", col("in_heads").alias("shared"))
        .union(suffix_matches.select("small", "large", lit(1)))
        .groupBy("small", "large")
        .agg(F.sum("shared").alias("shared"))
        .filter(has_min_overlap(col("shared")))
        .withColumns({"a": least("small", "large"), "b": greatest("small", "large")})
        .selectExpr(
            "a.name AS name_a",
            "b.name AS name_b",
            "a.size AS size_a",
            "b.size AS size_b",
            "shared",
        )
    )


def _meets_thresholds(
    count: Column, min_count: int, min_ratio: Fraction, total: Column
) -> Column:
    return (count >= min_count) & (
        count * min_ratio.denominator >= total * min_ratio.numerator
    )


def _in_prefix(role: str) -> Column:
    return col("degree") <= col(f"{role}.cutoff")


def _split_members(
    memberships: DataFrame, min_shared: int, min_similarity: Fraction
) -> DataFrame:
    """Return each shareable ``member`` with its ``degree`` and its set's name, size, cutoff and suffix size per role."""
    deduplicated = memberships.select("name", "member").distinct()
    degrees = deduplicated.groupBy("member").agg(F.count("*").alias("degree"))
    with_degrees = checkpoint_eagerly(
        lookup_join(deduplicated, degrees, ["member"], "inner")
    )

    # The windows run over a set's distinct degrees, of which there are at most sqrt(2n) for n memberships.
    set_window = Window.partitionBy("name")
    histogram = (
        with_degrees.groupBy("name", "degree")
        .count()
        .withColumn("from_top", F.sum("count").over(set_window.orderBy(desc("degree"))))
        .withColumn("size", F.sum("count").over(set_window))
    )

    def compute_split(min_ratio: Fraction) -> Column:
        in_prefix = _meets_thresholds(
            col("from_top"), min_shared, min_ratio, col("size")
        )
        cutoff = F.max(when(in_prefix, col("degree")))
        suffix_size = F.max(when(in_prefix, 0).otherwise(col("from_top")))
        return struct(
            "name", "size", cutoff.alias("cutoff"), suffix_size.alias("tail_size")
        )

    splits = histogram.groupBy("name", "size").agg(
        compute_split(2 * min_similarity / (1 + min_similarity)).alias("small"),
        compute_split(min_similarity).alias("large"),
    )
    shareable = lookup_join(
        with_degrees.filter(col("degree") > 1),
        splits.filter(col("large.cutoff") > 1),
        ["name"],
        "inner",
    )
    return checkpoint_eagerly(shareable.select("member", "degree", "small", "large"))


def _generate_candidate_pairs(members: DataFrame, tile: int) -> DataFrame:
    """Emit a (``small``, ``large``) pair per member in both prefixes, tiling high-degree members to limit skew."""
    num_tiles = ceil(col("degree") / tile)
    assigned_tile = pmod(xxhash64("large.name"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    small = members.filter(_in_prefix("small")).select(
        "member", all_tiles.alias("tile"), "small"
    )
    large = members.filter(_in_prefix("large")).select(
        "member", assigned_tile.alias("tile"), "large"
    )
    is_smaller = struct("small.size", "small.name") < struct("large.size", "large.name")
    return small.join(large, ["member", "tile"]).filter(is_smaller)

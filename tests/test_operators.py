"""Test the generic operators against plain Python references on skewed data (one key has at least a third of the rows)."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    isnull,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)

from lootline.operators.balance import (
    MIN_HOT_ROWS,
    detect_hot_groups,
    ensure_parallelism,
)
from lootline.operators.cooccurrence import count_common_members
from lootline.operators.graph import connected_components, pagerank
from lootline.operators.joins import lookup_join, salted_lookup_join, anti_join
from lootline.operators.lineage import (
    checkpoint_eagerly,
    delete_materialised,
    get_checkpoint_dir,
    materialise,
)
from lootline.operators.ordered import OrderedGroups, drop_copies
from lootline.operators.overlap import find_overlapping_sets
from lootline.operators.ranking import top_n
from lootline.operators.sessions import merge_sessions
from lootline.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.failures import to_local_path


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows with sequential IDs, where every other row has the hot key -1."""
    return spark.range(30_000).withColumn(
        "key", when(col("id") % 2 == 0, -1).otherwise(col("id") % 999)
    )


@pytest.mark.parametrize(
    ("keys", "min_hot_rows"), [(["key"], 4), (["key"], 10**6), ([], 4)]
)
def test_ordered_scans_match_python_reference(spark, setting, keys, min_hot_rows):
    setting(MIN_HOT_ROWS, min_hot_rows)
    rng = random.Random(1)
    key_pool = ["hot"] * 20 + [None] * 10 + [f"k{i}" for i in range(30)]
    rows = [
        (turn, rng.choice(key_pool), rng.randint(-5, 5), rng.choice([None, turn % 7]))
        for turn in range(600)
    ]
    expected, history_by_key = [], defaultdict(list)
    for turn, key, step, mark in rows:
        history = history_by_key[key if keys else None]
        running_total = step + (history[-1].level if history else 0)
        previous_mark = history[-1].mark if history else None
        max_previous_mark = max(
            (row.mark for row in history if row.mark is not None), default=None
        )
        history.append(SimpleNamespace(level=running_total, mark=mark))
        running_totals = [row.level for row in history]
        expected.append(
            (
                turn,
                running_total,
                min(running_totals),
                max(running_totals),
                max_previous_mark,
                previous_mark,
                len(history) == 1,
            )
        )

    df = create_literal_df(
        spark,
        rows + rows[:50] + rows[:1] * 300,
        "turn int, key string, step int, mark int",
    )
    result_df = (
        OrderedGroups.by(df.repartition(5), keys, ["turn"], drop_copies)
        .running_sum(level=col("step"))
        .running_min(low=col("level"))
        .running_max(high=col("level"))
        .earlier_max(best=col("mark"))
        .with_previous("mark")
        .rows.select(
            "turn", "level", "low", "high", "best", "previous.mark", isnull("previous")
        )
    )
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_distributes_hot_group_across_partitions(skewed, keys):
    assert (
        get_max_partition_share(
            OrderedGroups.by(skewed, keys, ["id"]).running_sum(total=col("id")).rows
        )
        < 0.2
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_handles_empty_input(skewed, keys):
    assert (
        OrderedGroups.by(skewed.filter("id < 0"), keys, ["id"])
        .with_previous("id")
        .rows.collect()
        == []
    )


def test_detect_hot_groups_flags_only_skewed_keys_above_threshold(skewed, setting):
    assert collect_sorted_rows(
        skewed.filter(detect_hot_groups(skewed, ["key"])).select("key").distinct()
    ) == [(-1,)]
    assert detect_hot_groups(skewed.filter("key >= 0"), ["key"]) is None
    setting(MIN_HOT_ROWS, 10**6)
    assert detect_hot_groups(skewed, ["key"]) is None


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    num_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=num_cores)
    assert ensure_parallelism(partitioned_df, ["id"]) is partitioned_df
    assert ensure_parallelism(
        spark.range(100, numPartitions=1), ["id"]
    ).rdd.getNumPartitions() == (num_cores if num_cores >= 4 else 1)


def test_lookup_join_splits_hot_key_when_table_is_too_large_to_broadcast(
    skewed, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    assert (
        get_max_partition_share(
            lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        )
        < 0.25
    )


def test_salted_join_distributes_exact_duplicates_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(0, 6_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, id % 500, null) AS key"
    )
    lookup_df = df.groupBy("key").count().filter("key IS NULL OR key > 9")
    salted_df = salted_lookup_join(
        df, lookup_df, ["key"], detect_hot_groups(df, ["key"])
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"])
    )
    assert get_max_partition_share(salted_df) < 0.25


def test_lookup_and_anti_joins_are_null_safe(spark):
    df = create_literal_df(spark, [["a"], [""], [None]], "key string")
    lookup_df = create_literal_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"])) == [
        (None, 2),
        ("", None),
        ("a", 1),
    ]
    assert collect_sorted_rows(anti_join(df, lookup_df.select("key"))) == [("",)]


def test_top_n_ranks_globally_and_within_groups(spark):
    df = create_literal_df(
        spark, [("a", 1), ("a", 3), ("a", 2), ("b", 9)], "key string, score int"
    )
    assert collect_sorted_rows(top_n(df, 2, [desc("score")])) == [
        ("a", 3, 2),
        ("b", 9, 1),
    ]
    assert collect_sorted_rows(top_n(df, 2, [desc("score")], ["key"])) == [
        ("a", 2, 2),
        ("a", 3, 1),
        ("b", 9, 1),
    ]


def test_sessions_split_at_exact_gap_and_merge_nested_spans(spark):
    spans = [
        ("a", 0, 0),
        ("a", 9, 9),
        ("a", 19, 19),
        ("b", 0, 100),
        ("b", 20, 21),
        ("b", 109, 109),
        ("b", -10, -10),
    ]
    df = create_literal_df(
        spark, spans, "key string, session_start long, session_end long"
    ).withColumn("spans", lit(1))
    boundary_columns = ("session_start", "session_end")
    timestamped_df = df.withColumns(
        {column: timestamp_micros(column) for column in boundary_columns}
    )
    merged_df = merge_sessions(
        timestamped_df, "key", [F.sum("spans").alias("spans")], gap=10
    )
    assert collect_sorted_rows(
        merged_df.withColumns(
            {column: unix_micros(column) for column in boundary_columns}
        )
    ) == [
        ("a", 0, 9, 2),
        ("a", 19, 19, 1),
        ("b", -10, -10, 1),
        ("b", 0, 109, 3),
    ]


def generate_random_sets(spark, num_sets, min_shared, similarity):
    """Return random set memberships with duplicate rows, and the expected overlapping pairs computed by brute force."""
    rng = random.Random(2)
    sets = {
        f"set_{i:03d}": {
            "everywhere",
            *(f"m{int(rng.expovariate(0.1))}" for _ in range(i % 25)),
        }
        for i in range(num_sets)
    }
    expected_pairs = [
        (a, b, len(sets[a]), len(sets[b]), num_shared)
        for a, b in combinations(sets, 2)
        if (num_shared := len(sets[a] & sets[b]))
        >= max(min_shared, similarity * len(sets[a] | sets[b]))
    ]
    memberships = [
        (name, member) for name, members in sets.items() for member in members
    ]
    assert expected_pairs
    return (
        create_literal_df(spark, memberships * 2, "name string, member string"),
        expected_pairs,
    )


@pytest.mark.parametrize(
    ("min_shared", "similarity"),
    [(1, "0"), (2, "0"), (2, "1/10"), (2, "1/4"), (3, "1/2")],
)
def test_overlapping_sets_match_brute_force(spark, min_shared, similarity):
    memberships_df, expected_pairs = generate_random_sets(
        spark, 60, min_shared, Fraction(similarity)
    )
    assert (
        collect_sorted_rows(
            find_overlapping_sets(
                memberships_df, min_shared, Fraction(similarity), tile=4
            )
        )
        == expected_pairs
    )


@pytest.mark.parametrize("words", [1, 4])
def test_common_member_counts_are_independent_of_block_size(spark, words):
    memberships_df, expected_pairs = generate_random_sets(
        spark, 130, min_shared=2, similarity=0
    )
    assert (
        collect_sorted_rows(count_common_members(memberships_df, 2, words))
        == expected_pairs
    )


def test_member_of_every_set_does_not_cause_join_explosion(spark):
    """A naive self-join on the shared member would produce five billion pairs."""
    members = explode(array(lit(-1), floor(col("id") / 2)))
    memberships_df = spark.range(100_000).select(
        col("id").alias("name"), members.alias("member")
    )
    assert find_overlapping_sets(memberships_df, 2).count() == 50_000


def test_similarity_threshold_prunes_pairs_sharing_only_two_universal_members(spark):
    unique_members = (col("id") * 20 + i for i in range(14))
    members = explode(array(lit(-1), lit(-2), *unique_members))
    memberships_df = spark.range(50_000).select(
        col("id").alias("name"), members.alias("member")
    )
    assert find_overlapping_sets(memberships_df, 2, Fraction(1, 10)).count() == 0


def test_only_tables_materialised_in_current_run_can_be_deleted(spark):
    materialised_df = materialise(spark.range(3), "numbers")
    path = to_local_path(materialised_df.inputFiles()[0])
    with pytest.raises(KeyError):
        delete_materialised(spark.read.parquet(str(path.parent)))
    assert path.exists()
    delete_materialised(materialised_df)
    assert not path.parent.exists()


def test_connected_components_handles_long_chain_star_and_isolated_node(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [sorted(pair) for pair in zip(chain, chain[1:])] + [
        [leaf, 150] for leaf in range(100, 150)
    ]
    nodes_df = create_literal_df(spark, [[node] for node in range(152)], "node int")
    components_df = connected_components(
        nodes_df, create_literal_df(spark, edges, "low int, high int")
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0 if node < 100 else 100 if node <= 150 else node) for node in range(152)
    ]


@pytest.mark.parametrize("num_edges", [0, 60])
def test_pagerank_matches_power_iteration(spark, num_edges):
    rng = random.Random(4)
    weights = {
        (rng.randrange(12), rng.randrange(18)): rng.randint(1, 9)
        for _ in range(num_edges)
    }
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = [1 / 20] * 20
    for _ in range(7):
        contributions = [
            sum(score for node, score in enumerate(scores) if not out_weights[node])
            / 20
        ] * 20
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = [0.15 / 20 + 0.85 * contribution for contribution in contributions]

    nodes_df = create_literal_df(spark, [[node] for node in range(20)], "node int")
    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = pagerank(
        nodes_df,
        create_literal_df(spark, edges, "source int, target int, weight int"),
        iterations=7,
    )
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        dict(enumerate(scores)), rel=1e-12
    )


def test_checkpoint_and_materialise_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_eagerly(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir in path
        for path in materialise(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))

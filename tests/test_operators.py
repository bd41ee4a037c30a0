import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tillhouse.operators import joins
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    broadcast_if_small,
    hot_keys,
    hot_keys_by_column,
    salted_join,
)
from tillhouse.operators.ranking import exact_medians, with_running_totals
from tillhouse.runtime import create_literal_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, value_col: str, hot_key: int, num_rows: int):
    """Build a DataFrame where a third of the rows have the hot key and some have a null key."""
    key = F.when(F.col("id") % 3 == 0, hot_key).when(
        F.col("id") % 7 > 0, F.col("id") % 40
    )
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), F.col("id").alias(value_col)
    )


def assign_key_frequencies(keys: list) -> dict:
    return {key: 0.5**rank for rank, key in enumerate(keys, 1)}


def test_hot_keys_include_null_and_exclude_rare_keys(spark):
    df = make_skewed_df(spark, "a", 1, 3000).union(
        spark.range(900).select(F.lit(None), "id")
    )
    assert set(hot_keys(df, "key")) == {1, None}
    assert hot_keys(df, "a") == {}


def test_salted_join_evenly_distributes_duplicates_from_one_file(spark, tmp_path):
    spark.range(4000, numPartitions=1).selectExpr(
        "1 AS key", "'same' AS a"
    ).write.parquet(str(tmp_path / "copies"))
    duplicates_df = spark.read.parquet(str(tmp_path / "copies"))
    lookup_df = spark.range(2).selectExpr("int(id) AS key")
    partition_sizes = (
        salted_join(duplicates_df, lookup_df, "key")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 4
        and max(count for _, count in partition_sizes) < 2 * 1000
    )

    # Rows are still joined when the file's row index metadata is unavailable.
    passthrough_df = duplicates_df.mapInArrow(
        lambda batches: batches, duplicates_df.schema
    )
    for no_row_index_df in (
        passthrough_df,
        duplicates_df.withColumn("_metadata", F.lit(0)),
    ):
        assert salted_join(no_row_index_df, lookup_df, "key").count() == 4000


def test_sampling_detects_hot_keys_in_multiple_columns(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10_000)
    df = make_skewed_df(spark, "a", 1, 200_000).withColumn(
        "day", F.when(F.col("a") % 2 == 0, "sale day")
    )
    actual = hot_keys_by_column(df, "key", "a", "day")
    assert {name: set(values) for name, values in actual.items()} == {
        "key": {1},
        "a": set(),
        "day": {"sale day", None},
    }
    assert actual["key"][1] == pytest.approx(1 / 3, abs=0.05)
    assert hot_keys(df.limit(0), "key") == {}


@pytest.mark.parametrize(
    ("how", "hot_left", "hot_right"),
    [
        ("left", [1, None], [2]),
        ("left", [2, 77], [1, 99, 3, None]),
        ("inner", [1], [1, 2]),
        ("semi", [1, None], []),
        ("anti", [1, None, 99], []),
    ],
)
def test_salted_join_matches_plain_join_regardless_of_skew_hints(
    spark, how, hot_left, hot_right
):
    left = make_skewed_df(spark, "a", 1, 300).union(
        create_literal_df(spark, [(99, 0), (99, 0)], "key bigint, a bigint")
    )
    right = make_skewed_df(spark, "b", 2, 60)
    joined_df = salted_join(
        left,
        right,
        "key",
        how,
        hot_left=assign_key_frequencies(hot_left),
        hot_right=assign_key_frequencies(hot_right),
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("hot_side", ["hot_left", "hot_right"])
def test_duplicate_hot_key_rows_span_multiple_partitions(spark, hot_side):
    duplicates_df = spark.range(8000, numPartitions=8).select(F.lit(1).alias("key"))
    lookup_df = spark.range(3).toDF("key")
    checkpointed = [
        df.checkpoint()
        for df in (
            (duplicates_df, lookup_df)
            if hot_side == "hot_left"
            else (lookup_df, duplicates_df)
        )
    ]
    joined_df = salted_join(
        *checkpointed, "key", **{"hot_left": {}, hot_side: {1: 1.0}}
    ).where(F.col("key") == 1)
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000


def test_distinct_hot_key_rows_are_evenly_partitioned(spark):
    df = (
        spark.range(8000, numPartitions=1)
        .select(F.lit(1).alias("key"), "id")
        .checkpoint()
    )
    joined_df = salted_join(df, spark.range(3).toDF("key"), "key")
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 2 * 8000 / 4


def test_salt_replication_is_bounded_with_many_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 5000)
    lookup_df = spark.range(500).toDF("key")
    replicated_df = joins.with_salt(
        lookup_df, "key", scattered={}, repeated=dict.fromkeys(range(500), 1 / 500)
    )
    assert replicated_df.count() <= 2 * joins._SALTS_PER_PARTITION * 5000


def test_broadcast_depends_on_row_count(spark):
    def is_broadcast(num_rows: int) -> bool:
        joined_df = spark.range(50).join(
            broadcast_if_small(spark.range(num_rows), max_rows=10), "id"
        )
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert is_broadcast(10) and not is_broadcast(11)


@pytest.mark.parametrize("by", [(), ("group",)])
def test_running_totals_continue_across_range_partitions(spark, by):
    rng = random.Random(3)
    records = [
        (rng.choice([None, *"aaab", f"g{position}"]), position, rng.randint(-5, 9))
        for position in range(400)
    ]
    df = create_literal_df(
        spark, records, "group string, place int, amount int"
    ).repartition(4)
    totals_df = with_running_totals(
        df, [F.desc("place")], {"so_far": F.col("amount")}, by
    )

    groups = {}
    for group, position, amount in reversed(records):
        groups.setdefault(group if by else None, {})[position] = amount
    expected = {
        position: (running_total, sum(amounts.values()))
        for amounts in groups.values()
        for position, running_total in zip(amounts, accumulate(amounts.values()))
    }
    assert {
        row.place: (row.so_far, row.so_far_total) for row in totals_df.collect()
    } == expected


def test_exact_medians(spark):
    rng = random.Random(5)
    groups = {
        "one": [4],
        "two": [1, 8],
        "same": [3] * 6,
        None: [rng.randrange(200) for _ in range(500)],
    }
    df = create_literal_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "group string, value int",
    )
    assert {
        group: stats
        for group, *stats in exact_medians(df, "value", ["group"]).collect()
    } == {
        name: [statistics.median(values), len(values)]
        for name, values in groups.items()
    }


def test_connected_components_across_graph_topologies(spark):
    graphs = {
        "chain": [(node, node + 1) for node in range(1000, 1400)],
        "star": [(-(2**63), node) for node in range(2000, 2300)],
        "ring": [(1, 2), (2, 3), (3, 1), (1, 2)],
        "loop": [(9, 9)],
        "pair": [(2**63 - 1, 5)],
    }
    edges_df = create_literal_df(
        spark,
        [edge for graph in graphs.values() for edge in graph],
        "a bigint, b bigint",
    )
    actual = {}
    for node, component in connected_components(edges_df).collect():
        actual.setdefault(component, []).append(node)
    expected = [
        {endpoint for edge in graph for endpoint in edge} for graph in graphs.values()
    ]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in members for component, members in actual.items())

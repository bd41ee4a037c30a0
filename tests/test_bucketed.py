import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import local, write_daily_files
from tests.comparison import collect_sorted_rows
from tests.spark_work import counted_rows, operators_above_bucketed_scans
from tillhouse.plans.bronze import ingest
from tillhouse.plans.silver import build_silver, look_up_customers, look_up_orders
from tillhouse.runtime import create_literal_df
from tillhouse.sources import bucketed
from tillhouse.sources.bucketed import BucketedTable

pytestmark = pytest.mark.usefixtures("as_if_large")

DAY = date(2024, 3, 20)


def keys(spark, *values):
    return create_literal_df(spark, [(value,) for value in values], "key int")


def test_daily_join_avoids_shuffle_and_sort_on_bucketed_side(zone, warehouse):
    write_daily_files(zone, DAY)
    ingest(zone, warehouse, DAY)
    build_silver(warehouse, buckets=3)
    for name, look_up in (("orders", look_up_customers), ("sales", look_up_orders)):
        joined_df = look_up(warehouse, zone.read_drop(name, DAY))
        (operators,) = operators_above_bucketed_scans(joined_df)
        assert operators[-1] == "ShuffledHashJoin" and set(operators[:-1]) <= {
            "Filter",
            "Project",
        }
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            warehouse.spark.table(warehouse.table("silver", name).sql_name)
        )


def test_hot_key_is_spread_across_sorted_buckets_and_lookup_returns_all_rows(
    spark, warehouse
):
    table = BucketedTable(warehouse.table("silver", "numbers"), "key", buckets=6)
    table.append(
        spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key"), "first"
    )
    files = table.table.read().inputFiles()
    keys_by_bucket = {
        re.search(r"_(\d+)\.c000", path)[1]: pq.read_table(local(path))[
            "key"
        ].to_pylist()
        for path in files
    }
    assert (
        len(files) == len(keys_by_bucket) == 6
        and max(map(len, keys_by_bucket.values())) < 1600
    )
    assert all(bucket == sorted(bucket) for bucket in keys_by_bucket.values())

    table.append(
        create_literal_df(spark, [(-1, "x"), (None, "y")], "key bigint, note string"),
        "second",
        hot={},
    )
    matched_rows = table.having(keys(spark, -1, -1, 4, None, 9999), "batch").collect()
    assert Counter((row.key, row.note, row.batch) for row in matched_rows) == {
        (-1, None, "first"): 2000,
        (4, None, "first"): 1,
        (-1, "x", "second"): 1,
    }
    with counted_rows(spark) as row_counts:
        table.having(keys(spark, 4, 5)).collect()
    assert row_counts["shuffled"] == 4


def test_batches_are_compacted_and_reappending_latest_is_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(bucketed, "FOLD_AT_BATCHES", 2)
    table = BucketedTable(warehouse.table("silver", "numbers"), "key", buckets=2)
    for batch_id in (0, 1, 2, 2):
        table.append(
            keys(spark, batch_id).withColumn("value", F.lit(batch_id)),
            f"batch-{batch_id}",
            hot={0: 0.5},
        )
    assert table.table.partitions == {"folded-batch-1", "batch-2"}
    assert collect_sorted_rows(table.having(keys(spark, 0, 1, 2))) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]
    with pytest.raises(ValueError, match="not stored in buckets of value"):
        BucketedTable(table.table, "value").having(table.table.read())

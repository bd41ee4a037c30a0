import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import local, write_landing_file, make_raw_df
from tests.comparison import sort_rows, collect_sorted_rows
from tillhouse.entities import CUSTOMERS, ENTITIES, RawTables
from tillhouse.runtime import new_scratch_path, create_literal_df
from tillhouse.sources import scans
from tillhouse.sources.export import LINE_ARCHIVE_SCHEMA
from tillhouse.sources.landing import DropRejected, LandingZone
from tillhouse.sources.line_archive import archived_path, restore_archive
from tillhouse.sources.warehouse import REGISTERED_VERSIONS, TableNotFound, Warehouse
from tillhouse.streaming import runner

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    table.replace(spark.range(3), notes={"step": 1})
    original_df = table.read()
    table.replace(original_df.select(F.col("id").cast("string").alias("text")))

    assert (
        collect_sorted_rows(spark.table(f"{warehouse.name}_silver.numbers"))
        == collect_sorted_rows(table.read())
        == [("0",), ("1",), ("2",)]
    )
    assert ids(original_df) == [0, 1, 2]
    assert table.notes == {} and len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    table.replace(spark.range(3), notes={"step": 1})
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.replace(failing_df, notes={"step": 2})
    assert (
        ids(table.read())
        == ids(spark.table(f"{warehouse.name}_silver.numbers"))
        == [0, 1, 2]
    )
    assert table.notes == {"step": 1}


def test_replace_partitions_can_empty_a_partition_without_rewriting_others(
    spark, warehouse
):
    table = warehouse.table("gold", "numbers")
    partition_expr = F.floor(F.col("id") / 10).cast("string")
    table.replace(spark.range(0, 30, 5), partition_expr)
    untouched_files = table.read(["0"]).inputFiles()
    table.replace_partitions(spark.range(11, 12), partition_expr, ["1", "2"])

    assert (
        ids(table.read())
        == ids(spark.table(f"{warehouse.name}_gold.numbers"))
        == [0, 5, 11]
    )
    assert table.read(["0"]).inputFiles() == untouched_files
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(spark.range(1), partition_expr, ["1"])


def test_append_is_idempotent_per_label(spark, warehouse):
    table = warehouse.table("bronze", "numbers")
    for label, start in (("first", 0), ("second", 2), ("second", 2)):
        table.append(spark.range(start, start + 2), label)
    assert ids(table.read()) == [0, 1, 2, 3]


def test_append_batch_compacts_batches_and_allows_retry_of_latest(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_PARTITION", 3)
    table = warehouse.table("bronze", "numbers")
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 6, 7):
        runner.append_batch(
            table, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert ids(table.read()) == list(range(8))
    assert len(table.partitions) == 4


def test_register_all_discovers_tables_from_storage(spark, tmp_path):
    root = str(tmp_path / "it's a root")
    Warehouse(spark, root, "first_session").table("gold", "numbers").replace(
        spark.range(2)
    )
    reopened_warehouse = Warehouse(spark, root, "later_session")
    reopened_warehouse.register_all()
    assert ids(spark.table("later_session_gold.numbers")) == [0, 1]
    with pytest.raises(TableNotFound):
        reopened_warehouse.read("gold", "nothing")


def test_managed_table_with_same_name_is_never_dropped(spark, warehouse):
    name = f"{warehouse.create_layer('gold')}.theirs"
    spark.range(2).write.option("compression", "none").saveAsTable(name)
    with pytest.raises(ValueError, match="does not belong"):
        warehouse.table("gold", "theirs").replace(spark.range(9))
    assert ids(spark.table(name)) == [0, 1]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_publish_alters_catalog_view_without_dropping_it(spark, warehouse, monkeypatch):
    unpartitioned = warehouse.table("gold", "flat")
    partitioned = warehouse.table("gold", "parted")
    unpartitioned.replace(spark.range(1))
    partitioned.append(spark.range(1), "a")
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda sql: statements.append(sql) or original_sql(sql)
    )
    unpartitioned.replace(spark.range(5, 7))
    partitioned.append(spark.range(1, 2), "b")
    partitioned.append(spark.range(3, 4), "a")

    gold_statements = [sql for sql in statements if f"{warehouse.name}_gold." in sql]
    assert len(gold_statements) == 3 and all(
        sql.startswith("ALTER VIEW") for sql in gold_statements
    )
    assert [
        ids(spark.table(f"{warehouse.name}_gold.{name}")) for name in ("flat", "parted")
    ] == [[5, 6], [1, 3]]


def test_concurrent_reader_sees_consistent_snapshots_during_schema_changes(
    spark, warehouse
):
    table = warehouse.table("gold", "changing")
    writes_done = threading.Event()

    def publish(version: int) -> None:
        df = spark.range(version + 1, numPartitions=1).selectExpr(
            "id", f"{version} AS column_{version}"
        )
        table.replace(df, (F.col("id") % 2).cast("string") if version % 3 else None)

    def poll_versions() -> set[int]:
        seen_versions = set()
        while not writes_done.is_set():
            rows = spark.sql(f"SELECT * FROM {table.sql_name}").collect()
            version = len(rows) - 1
            assert (
                [row[f"column_{version}"] for row in rows]
                == [version] * len(rows)
                != []
            )
            seen_versions.add(version)
        return seen_versions

    publish(0)
    initial_snapshot_df = spark.table(table.sql_name)
    with ThreadPoolExecutor() as pool:
        reader = pool.submit(poll_versions)
        try:
            for version in range(1, REGISTERED_VERSIONS + 3):
                publish(version)
        finally:
            writes_done.set()
    assert len(reader.result()) > 2 and collect_sorted_rows(initial_snapshot_df) == [
        (0, 0)
    ]
    assert (
        spark.sql(f"SHOW TABLES IN {warehouse.name}_versions").count()
        == REGISTERED_VERSIONS
    )


def test_value_with_line_break_is_rejected_before_overwrite(spark, zone):
    zone.land_drop(
        "customers", make_raw_df(spark, CUSTOMERS, {"name": "one line"}), MONDAY
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="line break"):
        zone.land_drop(
            "customers", make_raw_df(spark, CUSTOMERS, {"name": "two\nlines"}), MONDAY
        )
    assert collect_sorted_rows(zone.read_drop("customers", MONDAY).select("name")) == [
        ("one line",)
    ]


@pytest.mark.parametrize(
    "small_bytes", [scans.SMALL_FILE_BYTES, 0], ids=["small files", "large files"]
)
def test_headers_must_match_exactly_and_invalid_names_become_positional(
    zone, monkeypatch, small_bytes
):
    monkeypatch.setattr(scans, "SMALL_FILE_BYTES", small_bytes)
    for name, content in (("empty.csv", ""), ("blank.csv", "\ufeff \n\t\r\n ")):
        write_landing_file(zone, "sales", MONDAY, content, name)
    write_landing_file(zone, "sales", MONDAY, "a,,A,b.`c`\n1,2,3,4\n")
    write_landing_file(
        zone, "sales", MONDAY, '\ufeff\n \n"a",,A,b.`c`\r\n5,6,7,8\r\n', "b.csv"
    )
    landed_df = zone.read_drop("sales", MONDAY)
    assert landed_df.columns[:4] == ["a", "_c1", "_c2", "b.`c`"] and [
        row[:4] for row in collect_sorted_rows(landed_df)
    ][1] == tuple("5678")

    write_landing_file(zone, "sales", MONDAY, "A,,A,b.`c`\n", "c.csv")
    with pytest.raises(DropRejected, match="2 different headers"):
        zone.read_drop("sales", MONDAY)


def test_header_scan_reads_only_start_of_large_files(spark, zone):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    for name in ("a", "b"):
        write_landing_file(
            zone,
            "sales",
            MONDAY,
            f"\n{name},c\n" + f"{'x' * 97},y\n" * 400_000,
            f"{name}.csv",
        )
    bytes_before = get_bytes_read()
    assert list(zone.headers(zone.drop_files("sales", MONDAY)).values()) == [
        ("a", "c"),
        ("b", "c"),
    ]
    assert 0 < get_bytes_read() - bytes_before < 4_000_000


def test_header_scan_of_many_files_opens_none_on_driver(zone):
    class NoOpenFileSystem:
        def __getattr__(self, name: str):
            assert name != "open"
            return getattr(original_fs, name)

    for i in range(9_999):
        write_landing_file(zone, "sales", MONDAY, f"a,b\n{i},x\n", f"{i}.csv")
    write_landing_file(zone, "sales", MONDAY, "a,B\n", "odd one.csv")
    original_fs, zone.files._system = zone.files._system, NoOpenFileSystem()
    files_by_header = zone.by_header(zone.drop_files("sales", MONDAY))
    assert len(files_by_header.pop(("a", "b"))) == 9_999
    assert files_by_header == {
        ("a", "B"): [f"{zone.folder('sales', MONDAY)}/odd one.csv"]
    }


def test_landed_text_survives_round_trip(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path), multi_line=True)
    names = [
        "a,b",
        'say "hi"',
        '"',
        "  padded ",
        "Zoë 😀",
        "back\\slash\\",
        "#hash",
        "null",
        "two\nlines",
    ]
    zone.land_drop(
        "customers",
        make_raw_df(spark, CUSTOMERS, *({"name": name} for name in [*names, "", None])),
        MONDAY,
    )
    landed_df = zone.read_drop("customers", MONDAY).select("name")
    assert collect_sorted_rows(landed_df) == sort_rows(
        (name,) for name in [*names, None, None]
    )


def test_relanding_a_date_overwrites_only_that_date(spark, zone):
    def make_history(customer_id: int) -> RawTables:
        rows = [
            {"customer_id": customer_id, "load_date": day} for day in (MONDAY, TUESDAY)
        ]
        return RawTables(*(make_raw_df(spark, entity, *rows) for entity in ENTITIES))

    def read_landed_ids() -> list[list]:
        return [
            [row.customer_id for row in zone.read_drop("customers", day).collect()]
            for day in (MONDAY, TUESDAY)
        ]

    zone.land_history(make_history(1))
    zone.land_history(make_history(2), [TUESDAY])
    assert read_landed_ids() == [["1"], ["2"]]
    zone.land_drop("customers", make_raw_df(spark, CUSTOMERS), MONDAY)
    assert read_landed_ids() == [[], ["2"]]


def test_read_drop_reads_only_top_level_csv_files(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone [1]"))
    write_landing_file(
        zone, "sales", MONDAY, '\na,b\n 1 ,""\n\n2\n3,4,5\n', "x+y z.csv"
    )
    for ignored_file in ("a.csv.tmp", "old/a.csv", "old.csv/a.csv", "k=v/a.csv"):
        write_landing_file(zone, "sales", MONDAY, "other\n9\n", ignored_file)
    lineage = ("2024-03-04", "raw/sales/2024-03-04/x+y z.csv")
    records = [(" 1 ", None), ("2", None), ("3", "4")]
    assert collect_sorted_rows(zone.read_drop("sales", MONDAY)) == [
        (*record, *lineage) for record in records
    ]
    with pytest.raises(DropRejected):
        zone.read_drop("sales", TUESDAY)


def test_large_archived_file_is_restored_in_chunks_with_header(spark, zone):
    path = f"raw/sales/{MONDAY}/long.csv"
    lines = ["", "", "", "", "number", *map(str, range(12))]
    archive_rows = [
        (path, line_number, line) for line_number, line in enumerate(lines, 1)
    ] + [("../escape.csv", 1, "x")]
    restore_archive(
        create_literal_df(spark, archive_rows[::-1], LINE_ARCHIVE_SCHEMA),
        zone,
        lines_per_piece=3,
    )

    restored_df = zone.read_drop("sales", MONDAY).select(
        F.col("number").cast("int"), archived_path(F.col("source_file"))
    )
    assert sorted(map(tuple, restored_df.collect())) == [
        (number, path) for number in range(12)
    ]
    assert len(zone.drop_files("sales", MONDAY)) == 6
    assert not (local(zone.root).parent / "escape.csv").exists()

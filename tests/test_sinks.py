"""Check the sinks' write guarantees under repeated runs and retries after partial failures."""

import json
import math
import shutil
from itertools import cycle, product
from pathlib import Path
from unittest import mock
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, udf

from daylume import workspace
from daylume.sinks.compaction import compact_log
from daylume.sinks.csv_files import write_csv_per_folder
from daylume.sinks.documents import (
    append_documents,
    find_documents,
    read_collection,
    text_field,
)
from daylume.sinks.period_table import PeriodTable
from daylume.sinks.sql import CatalogTable, JdbcTable, TableExistsError
from daylume.sinks.tables import append_idempotent, read_log, write_log
from daylume.storage import ManagedFolder, StoragePath
from tests.support import assert_same_rows, stopping_at, table, write_parquet

SCHEMA = "date string, version int"
STORED_ROWS = [("2018-01-01", 1), ("2018-01-02", 1), ("2018-02-01", 1), ("junk", 1)]


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.fixture
def monthly(spark, tmp_path):
    period_table = PeriodTable(spark, str(tmp_path), SCHEMA, col("date"), "month")
    period_table.append(table(spark, STORED_ROWS, SCHEMA))
    return period_table


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, monthly):
    unaffected_files = list_parquet_files(tmp_path / "period=2018-02")
    updates_df = table(
        spark, [("2018-01-01", 2), ("2018-01-02", 0), ("2018-03-01", 1)], SCHEMA
    )
    reopened = PeriodTable(spark, str(tmp_path), SCHEMA, col("date"), "day")
    for _ in range(2):
        assert reopened.upsert(updates_df, ["date"], ["version"]) == [
            "2018-01",
            "2018-03",
        ]
    expected = [("2018-01-01", 2), *STORED_ROWS[1:], ("2018-03-01", 1)]
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("period"), expected)
    assert list_parquet_files(tmp_path / "period=2018-02") == unaffected_files
    assert not list(tmp_path.glob("_staging*"))


def test_replace_can_empty_a_partition(monthly):
    monthly.replace(
        ["2018-01", "2018-02"], monthly.read().filter("date = '2018-01-02'")
    )
    assert_same_rows(monthly.read(), [STORED_ROWS[1], STORED_ROWS[3]])


def test_staged_files_are_committed_without_rewriting(spark, tmp_path, monthly):
    with stopping_at(DataFrameWriter, "parquet", 2):
        monthly.upsert(table(spark, [("2018-01-01", 2)], SCHEMA), ["date"], ["version"])
    staged_inodes = {
        file.stat().st_ino for file in tmp_path.glob("_staging*/rows/*/*.parquet")
    }
    monthly.recover()
    assert {
        file.stat().st_ino
        for file in list_parquet_files(tmp_path / "period=2018-01")
        if pq.read_table(file)
    } == staged_inodes


@pytest.mark.parametrize(
    ("stop", "version"),
    [
        ((DataFrameWriter, "parquet", 1), 1),
        ((DataFrameWriter, "parquet", 2), 2),
        *(
            ((StoragePath, "rename", call), 1 if call == 1 else 2)
            for call in range(1, 6)
        ),
    ],
)
def test_interrupted_upsert_loses_no_data(spark, tmp_path, monthly, stop, version):
    def make_rows(version):
        return [
            ("2018-01-01", version),
            ("2018-02-01", version),
            STORED_ROWS[1],
            STORED_ROWS[3],
        ]

    updates_df = table(spark, make_rows(2)[:2], SCHEMA)
    with stopping_at(*stop):
        monthly.upsert(updates_df, ["date"], ["version"])
    if stop[1:] == ("parquet", 2):
        # Simulate the worst-case overwrite failure: the old files are deleted and the new ones are not yet in place.
        shutil.rmtree(tmp_path / "period=2018-01")
    reopened = PeriodTable(spark, str(tmp_path), SCHEMA, col("date"))
    assert_same_rows(reopened.read(), make_rows(version))
    reopened.upsert(updates_df, ["date"], ["version"])
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("period"), make_rows(2))


def test_insert_missing_treats_nulls_as_equal(spark, monthly):
    df = table(spark, [("2018-01-01", None), STORED_ROWS[0]], SCHEMA)
    for _ in range(2):
        monthly.insert_missing(df, df.columns)
    assert_same_rows(monthly.read(), [*STORED_ROWS, ("2018-01-01", None)])


def test_orphaned_task_output_is_not_committed_by_later_write(spark, tmp_path, monthly):
    row = ("2018-01-09", 1)
    orphan_path = (
        tmp_path
        / "_temporary"
        / "0"
        / "task_201801010000_0001_m_000000"
        / "period=2018-01"
        / "part-0.parquet"
    )
    write_parquet(orphan_path, [row], SCHEMA)
    monthly.insert_missing(table(spark, [row], SCHEMA), ["date"])
    assert_same_rows(monthly.read(), [*STORED_ROWS, row])


def test_each_catalog_append_uses_unique_temp_directory(spark, tmp_path):
    catalog_table = CatalogTable(f"t{uuid4().hex}", str(tmp_path))
    list_temp_dirs = udf(
        lambda: ",".join(path.name for path in (tmp_path / "_temporary").iterdir())
    ).asNondeterministic()
    for _ in range(3):
        catalog_table.write(spark.range(1).select(list_temp_dirs().alias("folder")))
    assert catalog_table.read(spark).distinct().count() == 3


def test_catalog_table_data_survives_drop_table(spark, tmp_path):
    catalog_table = CatalogTable(f"t{uuid4().hex}", str(tmp_path))
    for _ in range(2):
        catalog_table.write(table(spark, STORED_ROWS, SCHEMA))
        spark.sql(f"DROP TABLE {catalog_table.name}")
    assert_same_rows(catalog_table.read(spark), STORED_ROWS * 2)


def test_csv_round_trip_preserves_text_and_precision(spark, tmp_path):
    texts = ["".join(chars) for chars in product('a ,"\\#\r\t한', repeat=3)] + [
        " ",
        '"',
        "null",
        None,
    ]
    numbers = cycle([0.1 + 0.2, -1e-300, 2e23, math.inf, None])
    rows = list(
        zip(
            texts,
            numbers,
            cycle(["", "007", "a/b=c%2F 한", "한" * 40, "글" * 40, "long/" * 80]),
        )
    )
    schema = "text string, number double, folder string"
    assert_same_rows(
        write_csv_per_folder(table(spark, rows, schema), str(tmp_path / "export")), rows
    )


def test_empty_write_is_noop(spark, tmp_path):
    log_path = str(tmp_path / "log")
    df = table(spark, STORED_ROWS, SCHEMA)
    assert write_log(df.limit(0), log_path, SCHEMA).isEmpty()
    append_idempotent(df.limit(0), log_path, "a")
    assert not Path(log_path).exists()
    write_log(df, log_path, SCHEMA)
    assert_same_rows(write_log(df.limit(0), log_path, SCHEMA, "overwrite"), STORED_ROWS)


@pytest.mark.parametrize("stop", [("write_text", 1), ("rename", 2)])
def test_interrupted_append_is_applied_exactly_once_on_retry(spark, tmp_path, stop):
    df = table(spark, STORED_ROWS, SCHEMA).repartitionByRange(3, "date")
    with stopping_at(StoragePath, *stop):
        append_idempotent(df, str(tmp_path), "a")
    for token in ("a", "a", "b"):
        append_idempotent(df, str(tmp_path), token)
    assert_same_rows(read_log(spark, str(tmp_path), SCHEMA), STORED_ROWS * 2)


@pytest.mark.parametrize("stopped_rename", [None, 1, 2])
def test_compaction_deduplicates_and_sorts_rows(spark, tmp_path, stopped_rename):
    log_path = tmp_path / "log"
    table(spark, STORED_ROWS[::-1] * 3, SCHEMA).write.parquet(str(log_path))
    if stopped_rename:
        with stopping_at(StoragePath, "rename", stopped_rename):
            compact_log(spark, str(log_path), ["date"])
    backup_path = compact_log(spark, f"{log_path}/", ["date"])
    actual = [
        tuple(row.values())
        for file in sorted(list_parquet_files(log_path))
        for row in pq.read_table(file).to_pylist()
    ]
    assert actual == STORED_ROWS
    assert spark.read.parquet(backup_path).count() == (4 if stopped_rename == 2 else 12)


def test_compaction_keeps_partitioned_table_usable(spark, tmp_path):
    def open_table(grain):
        return PeriodTable(spark, str(tmp_path / "log"), SCHEMA, col("date"), grain)

    open_table("month").append(table(spark, STORED_ROWS * 2, SCHEMA))
    compact_log(spark, str(tmp_path / "log"), ["date"])
    open_table("day").insert_missing(table(spark, STORED_ROWS, SCHEMA), ["date"])
    assert_same_rows(open_table("day").read(), STORED_ROWS)


def test_compaction_preserves_partition_values_as_strings(spark, tmp_path):
    log_path = str(tmp_path / "log")
    schema = "value int, station string, day string"
    rows = [(1, "013", "01"), (1, "13", "01"), (1, None, "1.0"), (1, "a=b/c", "1")]
    table(spark, rows * 2, schema).write.partitionBy("station", "day").parquet(log_path)
    partition_dirs = {file.parent for file in list_parquet_files(tmp_path / "log")}
    compact_log(spark, log_path, ["value"])
    assert_same_rows(spark.read.schema(schema).parquet(log_path), rows)
    assert {
        file.parent for file in list_parquet_files(tmp_path / "log")
    } == partition_dirs


def test_compaction_aborts_on_concurrent_write(spark, tmp_path):
    log_path = str(tmp_path / "log")
    table(spark, STORED_ROWS * 2, SCHEMA).write.parquet(log_path)
    with mock.patch.object(StoragePath, "size", side_effect=[1, 2]), pytest.raises(
        RuntimeError, match="written to"
    ):
        compact_log(spark, log_path, ["date"])
    assert_same_rows(spark.read.parquet(log_path), STORED_ROWS * 2)


@pytest.fixture(params=["jdbc", "catalog"])
def sql_table(request, tmp_path):
    name = f"t{uuid4().hex}"
    if request.param == "jdbc":
        return JdbcTable(name, "jdbc:derby:memory:tests;create=true")
    return CatalogTable(name, str(tmp_path / name))


def test_sql_write_modes(spark, sql_table):
    rows = [(1, ""), (2, None), (3, " 한글 "), (4, "07"), (5, "10")]
    df = table(spark, rows, "id bigint, set string")
    sql_table.write(df, "fail")
    sql_table.write(df, "append")
    with pytest.raises(TableExistsError):
        sql_table.write(df, "fail")
    assert_same_rows(sql_table.read(spark), rows * 2)
    sql_table.write(df, "replace")
    assert_same_rows(sql_table.read(spark, split_by="id"), rows)


def test_jdbc_read_is_range_partitioned(spark):
    jdbc_table = JdbcTable(
        f"t{uuid4().hex}", "jdbc:derby:memory:tests;create=true", connections=3
    )
    rows = [
        (month if month != 2 else None, f"2018-{month:02}-05 10")
        for month in range(1, 13)
    ]
    jdbc_table.write(
        table(spark, rows, "id bigint, datehour string"), time_key="datehour"
    )
    for column in ("id", "datehour"):
        df = jdbc_table.read(spark, split_by=column)
        assert_same_rows(df, rows)
        assert df.select(spark_partition_id()).distinct().count() == 3


def test_sql_append_inserts_only_missing_rows(spark, sql_table):
    rows = [(1, "a"), (1, "a"), (2, None), (10**7, "c")]
    sql_table.write(
        table(spark, [rows[0], rows[2], (0, "older")], "id bigint, value string")
    )
    for _ in range(2):
        sql_table.append_missing(table(spark, rows, "id bigint, value string"), "id")
    assert_same_rows(sql_table.read(spark), [*rows, (0, "older")])


def test_documents_are_appended_and_matched_by_type(spark, tmp_path):
    values = {"int": 3, "float": 3.0, "text": "3", "true": True, "one": 1, "null": None}
    for name, value in values.items():
        document = json.dumps({"name": name, "a": {"b.c (%)": value}})
        append_documents(
            table(spark, [("basic", document)], "category string, document string"),
            str(tmp_path),
        )

    def find_names(value, category="basic"):
        matched_df = find_documents(
            read_collection(spark, str(tmp_path), category), {("a", "b.c (%)"): value}
        )
        return {row[0] for row in matched_df.select(text_field("name")).collect()}

    assert [find_names(3), find_names("3"), find_names(True), find_names(1)] == [
        {"int", "float"},
        {"text"},
        {"true"},
        {"one"},
    ]
    assert find_names(3, "all") == set()


def test_clear_scratch_removes_only_own_subdirectory_of_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    workspace.materialize(spark.range(3), "numbers")
    scratch_dir = Path(workspace.new_scratch_path(spark, "x")).parent
    (checkpoint_dir / "foreign").mkdir()
    assert scratch_dir.parent == checkpoint_dir
    workspace.clear_scratch(spark)
    assert not scratch_dir.exists() and (checkpoint_dir / "foreign").exists()
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(checkpoint_dir / "foreign"))


def test_local_scratch_directory_is_rejected_on_cluster():
    cluster_session = mock.Mock(
        conf={"spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(cluster_session, "x")

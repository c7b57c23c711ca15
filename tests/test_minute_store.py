"""Minute store tests for large inputs, malformed cells and skewed keys. All cells are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from daylume.analysis.stored_minutes import rebuild_measurements
from daylume.jobs import spectra
from daylume.operators import crowding, sizing
from daylume.sinks.minute_store import CELL_KEY, MinuteStore
from tests.support import assert_same_rows, at, measurement_text, table, write_parquet

NOON = "2018-06-01 1200"
EARLY = at("2018-06-02 00:00")
LATE = at("2018-06-03 00:00")

CURRENT_CELLS = [
    (1, NOON, "sp_ird", "300.0", "2", LATE),
    (1, NOON, "sp_ird", "310.0", "3", EARLY),
    (1, NOON, "results", "CCT", None, LATE),
    (1, NOON, "results", None, "nameless", LATE),
    (1, NOON, None, "Note", "stray", None),
    (None, None, "uv", "uvi", "4", LATE),
    (2, "no minute", "other", "Note", "alone", LATE),
]
SUPERSEDED_CELLS = [
    *(
        (1, NOON, "sp_ird", "300.0", "9", at(f"2018-06-01 13:{minute:02}"))
        for minute in range(40)
    ),
    (1, NOON, "results", "CCT", "5000", EARLY),
    (None, None, "uv", "uvi", "5", None),
]


@pytest.fixture(
    params=[0, 10, 1000], ids=["all crowded", "one crowded", "none crowded"]
)
def any_crowding(request, monkeypatch):
    monkeypatch.setattr(crowding, "CROWDED_ABOVE", request.param)


def import_cells(spark, base_dir, cells) -> str:
    store_path = str(base_dir / "store")
    spectra.import_minute_cells(
        spark,
        write_parquet(base_dir / "100% of it+.parquet", cells, "minute_cells"),
        store_path,
    )
    return store_path


def make_cells(num_stations: int) -> list[tuple]:
    return [
        (station, NOON, "sp_ird", f"{wl}.0", "1", LATE)
        for station in range(num_stations)
        for wl in range(300, 305)
    ]


def find_plan_nodes(df, capsys, pattern: str) -> list[str]:
    df.explain()
    return re.findall(pattern, capsys.readouterr().out)


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("parts", [12, 36])
def test_large_day_is_written_in_bounded_partitions(
    spark, tmp_path, monkeypatch, parts
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)
    cells_path, files_path, store_path = (
        tmp_path / name for name in ("cells.parquet", "files.parquet", "store")
    )
    for station in range(parts):
        points = [(float(wl), 1 / (wl + station)) for wl in range(300, 400)]
        cell_rows = [
            (station, NOON, "sp_ird", str(wl), str(ird), EARLY) for wl, ird in points
        ]
        write_parquet(cells_path / f"{station}.parquet", cell_rows, "minute_cells")
        file_rows = [
            (
                f"{station}/20180601/a.isd",
                station,
                LATE,
                measurement_text(points=points),
            )
        ]
        write_parquet(files_path / f"{station}.parquet", file_rows, "spectro_files")
    spectra.import_minute_cells(spark, str(cells_path), str(store_path))
    original_conf = spark.conf.getAll
    current_df = spectra.load_minute_store(spark, str(files_path), str(store_path))
    assert spark.conf.getAll == original_conf
    assert_same_rows(
        current_df.filter("family = 'sp_ird'").groupBy("load_no").count(),
        [(1, 100 * parts)],
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in store_path.glob("period=*/*.parquet")
        )
        <= 250
    )


@pytest.mark.parametrize("stations", [200, 800])
def test_versions_are_sorted_in_bounded_partitions(
    spark, tmp_path, monkeypatch, capsys, stations
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 400)
    cells_df = MinuteStore(
        spark, import_cells(spark, tmp_path, make_cells(stations))
    ).cells()
    assert find_plan_nodes(
        cells_df, capsys, r"(Sort|Exchange) (?:\[|hashpartitioning\()station_code"
    ) == ["Sort", "Exchange"]
    assert cells_df.count() == 5 * stations
    assert max_partition_rows(cells_df) <= sizing.TASK_ROWS


def test_skewed_minute_versions_are_deduplicated_map_side(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(crowding, "CROWDED_ABOVE", 10)
    cells_df = MinuteStore(
        spark, import_cells(spark, tmp_path, SUPERSEDED_CELLS)
    ).cells()
    assert find_plan_nodes(
        cells_df, capsys, r"Exchange hashpartitioning.*qualifier.*\n.*partial_max_by"
    )


def test_malformed_and_duplicate_cells_keep_latest_version(
    spark, tmp_path, any_crowding
):
    cells_df = MinuteStore(
        spark,
        import_cells(spark, tmp_path, CURRENT_CELLS + SUPERSEDED_CELLS + CURRENT_CELLS),
    ).cells()
    assert_same_rows(
        cells_df.select(*CELL_KEY, "cell_value", "written_at"), CURRENT_CELLS
    )


def test_empty_import_leaves_store_empty(spark, tmp_path):
    assert MinuteStore(spark, import_cells(spark, tmp_path, [])).cells().isEmpty()


@pytest.mark.parametrize("stations", [200, 800])
def test_export_shuffles_once_into_bounded_partitions(
    spark, monkeypatch, capsys, stations
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 800)
    minutes_df = rebuild_measurements(
        table(spark, make_cells(stations), "minute_cells")
    )
    assert find_plan_nodes(minutes_df, capsys, r"\b(Sort|Exchange) ") == [
        "Sort",
        "Exchange",
    ]
    assert minutes_df.count() == stations
    assert 5 * max_partition_rows(minutes_df) <= sizing.TASK_ROWS


def test_export_aggregation_reuses_cell_sort_order(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        spectra,
        "write_table",
        lambda df, *_: find_plan_nodes(df, capsys, r"\b(Sort|\w*HashAggregate)\b"),
    )
    assert spectra.export_minute_store(
        spark, import_cells(spark, tmp_path, CURRENT_CELLS), str(tmp_path / "out")
    ) == ["Sort"]


def test_export_pre_aggregates_skewed_minute_before_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(crowding, "CROWDED_ABOVE", 10)
    minutes_df = rebuild_measurements(table(spark, SUPERSEDED_CELLS, "minute_cells"))
    assert find_plan_nodes(
        minutes_df, capsys, r"Exchange hashpartitioning.*qualifier.*\n.*partial_max"
    )


def test_export_returns_one_row_per_minute_for_malformed_and_duplicate_cells(
    spark, any_crowding
):
    tied = [(1, NOON, "sp_ird", "300.0", "1", LATE)]
    minutes_df = rebuild_measurements(
        table(
            spark,
            tied + CURRENT_CELLS + SUPERSEDED_CELLS + CURRENT_CELLS + tied,
            "minute_cells",
        )
    )
    assert_same_rows(
        minutes_df.select(
            "station_code", "rowkey", "results", "spectrum", "leftovers", "stored_uvi"
        ),
        [
            (1, NOON, {"CCT": None}, [{"wl": 300.0, "ird": 2.0}], 1, None),
            (None, None, {}, [], 0, 4.0),
            (2, "no minute", {}, [], 0, None),
        ],
    )


def test_export_of_empty_input_is_empty(spark):
    assert rebuild_measurements(table(spark, [], "minute_cells")).isEmpty()

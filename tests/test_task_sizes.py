"""Test that task count scales with input size while task size stays bounded. All readings are synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from daylume.analysis.hourly import WEATHER_COLUMNS
from daylume.analysis.weather import aggregate_time_buckets
from daylume.archive import STATION_HOUR_TABLES, Archive
from daylume.jobs.light import build_station_hours
from daylume.operators import sizing
from daylume.plans.environment.queries import environment_correlations
from daylume.session import session_settings
from daylume.sinks.compaction import compact_log
from tests.support import assert_same_rows, write_archive, write_parquet

TASK_ROWS = 400
DAYS = [f"2018-06-{day:02}" for day in range(1, 11)]
MINUTES = range(0, 60, 12)


@pytest.fixture
def few_rows_a_task(monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", TASK_ROWS)


@pytest.fixture
def few_bytes_a_task(spark, monkeypatch):
    """Lower the target bytes per task, along with AQE's minimum partition size (1 MB by default)."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 512)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        yield


def weather_rows(num_stations: int) -> list[tuple]:
    """Build 50 rows per station over the noon hour of ten days, with temperature = minute and humidity = day."""
    return [
        (
            station,
            f"{day} 12:{minute:02}",
            str(minute),
            None,
            None,
            day[-2:],
            None,
            None,
            day[-2:],
            None,
            None,
        )
        for station in range(num_stations)
        for day in DAYS
        for minute in MINUTES
    ]


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def read_part_files(directory: Path) -> list[list[tuple]]:
    files = sorted(directory.glob("*.parquet"))
    return [
        [tuple(row.values()) for row in pq.read_table(file).to_pylist()]
        for file in files
    ]


@pytest.mark.parametrize("stations", [40, 160])
def test_weather_minutes_partition_size_is_bounded(
    spark, tmp_path, few_rows_a_task, stations
):
    archive_dir = write_archive(tmp_path, weather_minutes=weather_rows(stations))
    minutes_df = Archive(spark, archive_dir).weather_minutes(["temperature"])
    assert minutes_df.count() == 50 * stations
    assert max_partition_rows(minutes_df) <= 1.5 * TASK_ROWS


def test_weather_minutes_has_no_map_side_aggregation(spark, tmp_path, capsys):
    Archive(
        spark, write_archive(tmp_path, weather_minutes=weather_rows(1))
    ).weather_minutes(["humidity"]).explain()
    assert re.findall("Aggregate|Exchange", capsys.readouterr().out) == [
        "Aggregate",
        "Aggregate",
        "Exchange",
    ]


def test_station_hours_are_built_in_small_tasks(spark, tmp_path, few_bytes_a_task):
    archive_dir = write_archive(tmp_path, weather_minutes=weather_rows(160))
    Archive(spark, archive_dir).table("weather_minutes")
    original_conf = spark.conf.getAll
    hours_df = build_station_hours(spark, archive_dir, str(tmp_path / "hours"))
    assert spark.conf.getAll == original_conf
    assert max(map(len, read_part_files(tmp_path / "hours"))) <= 120
    expected = [
        (station, f"{day} 12", 24.0, 5) for station in range(160) for day in DAYS
    ]
    assert_same_rows(
        hours_df.select("station_code", "datehour", "temperature", "weather_rows"),
        expected,
    )


def test_correlation_task_count_scales_with_archive_size(
    spark, tmp_path, few_bytes_a_task
):
    archive_dir = write_archive(tmp_path, weather_minutes=weather_rows(160))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", archive_dir)
    try:
        correlations_df = environment_correlations(spark, archive_dir).filter(
            "correlation IS NOT NULL"
        )
        assert_same_rows(
            correlations_df, [(1, 12, "humidity", "wind_speed", 1600, 1.0)]
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(archive_dir)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    input_bytes = sum(
        (tmp_path / f"{name}.parquet").stat().st_size for name in STATION_HOUR_TABLES
    )
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        >= input_bytes / sizing.TASK_BYTES
    )


@pytest.mark.parametrize("stations", [20, 80])
def test_log_compaction_partition_size_is_bounded(
    spark, tmp_path, few_rows_a_task, stations
):
    rows = weather_rows(stations)
    log_dir = tmp_path / "log"
    write_parquet(log_dir / "part.parquet", rows[::-1] + rows[::7], "weather_minutes")
    compact_log(spark, str(log_dir), ["station_code", "datetime"])
    parts = read_part_files(log_dir)
    assert [row for part in parts for row in part] == rows
    assert max(map(len, parts)) <= TASK_ROWS


def test_time_buckets_are_aggregated_without_extra_shuffle(
    spark, tmp_path, capsys, few_rows_a_task
):
    minutes_df = Archive(
        spark, write_archive(tmp_path, weather_minutes=weather_rows(160))
    ).weather_minutes(WEATHER_COLUMNS)
    buckets_df = aggregate_time_buckets(minutes_df)
    buckets_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert max_partition_rows(buckets_df.filter("width = 10")) <= 1.5 * TASK_ROWS


def test_time_bucket_spanning_midnight_is_not_split(spark, tmp_path):
    readings = {"1970-01-01 23:59": "1", "1970-01-02 00:01": "3"}
    archive_dir = write_archive(
        tmp_path,
        weather_minutes=[(1, *reading, *[None] * 8) for reading in readings.items()],
    )
    buckets_df = aggregate_time_buckets(
        Archive(spark, archive_dir).weather_minutes(WEATHER_COLUMNS), [7]
    )
    assert_same_rows(buckets_df, [(1, 7, "1970-01-01 23:55", 2, 2.0, None, None)])

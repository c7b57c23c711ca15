"""Test that streaming job output is independent of arrival order, batch size, interruptions and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from unittest import mock

import pytest

from daylume.sinks.period_table import PeriodTable
from daylume.storage import StoragePath
from daylume.streaming import live_tables, loggers
from daylume.streaming.landing import FILES_PER_BATCH, StreamRun
from tests.support import (
    air_payload,
    assert_same_rows,
    at,
    make_edge_case_day_folder,
    write_parquet,
)


def wait_until(condition):
    deadline = time.monotonic() + 60
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.05)


def match_uvi_with_forecast(spark, landing, table, run):
    return live_tables.keep_uvi_with_forecast(spark, landing, landing, table, run)


# Each job's entry point and the mid-batch call at which to interrupt it.
JOBS = {
    "air_realtime_logger": (loggers.log_air_hours, (StoragePath, "rename", 2)),
    "stream_air_retry_filter": (
        live_tables.log_air_hours_without_retries,
        (PeriodTable, "append", 2),
    ),
    "uvi_slot_logger": (loggers.log_uvi_slots, (StoragePath, "rename", 2)),
    "forecast_logger": (loggers.log_forecasts, (StoragePath, "rename", 2)),
    "stream_air_dedup": (live_tables.keep_distinct_air_log, (PeriodTable, "append", 2)),
    "stream_uvi_upsert": (live_tables.keep_current_uvi, (StoragePath, "rename", 2)),
    "stream_spectral_half_hours": (
        live_tables.keep_spectral_half_hours,
        (PeriodTable, "replace", 2),
    ),
    "stream_air_grade_changes": (
        live_tables.keep_air_level_changes,
        (PeriodTable, "replace", 2),
    ),
    "stream_feed_outages": (live_tables.keep_feed_outages, (PeriodTable, "replace", 4)),
    "stream_uvi_with_forecast": (match_uvi_with_forecast, (PeriodTable, "upsert", 2)),
}


def test_late_reading_retracts_level_change_in_later_partition(spark, tmp_path):
    def ingest_batch(batch_id, *readings):
        rows = [
            (batch_id, "air", "hourly", 1, at(hour), air_payload((hour, pm10)))
            for hour, pm10 in readings
        ]
        write_parquet(tmp_path / "landing" / f"{batch_id}.parquet", rows, "api_replies")
        run = StreamRun(str(tmp_path / "checkpoint"), once=True)
        changes_df = live_tables.keep_air_level_changes(
            spark, str(tmp_path / "landing"), str(tmp_path / "out"), run
        )
        return changes_df.select("datehour", "previous_level", "level")

    initial_df = ingest_batch(
        1,
        ("2018-01-01 10:00", "10"),
        ("2018-06-01 10:00", "90"),
        ("2018-09-01 10:00", "200"),
    )
    assert_same_rows(
        initial_df,
        [("2018-01-01 10", None, 1), ("2018-06-01 10", 1, 3), ("2018-09-01 10", 3, 4)],
    )
    september_files = set((tmp_path / "out" / "period=2018-09").iterdir())
    updated_df = ingest_batch(2, ("2018-03-01 10:00", "100"))
    assert_same_rows(
        updated_df,
        [("2018-01-01 10", None, 1), ("2018-03-01 10", 1, 3), ("2018-09-01 10", 3, 4)],
    )
    assert set((tmp_path / "out" / "period=2018-09").iterdir()) == september_files


def test_in_order_batch_does_not_read_old_partitions(spark, tmp_path):
    def ingest_batch(batch_id, *days):
        rows = [
            (
                day,
                "air",
                "hourly",
                2 if day in (1, 9) else 1,
                at(f"2018-01-0{day}"),
                None,
            )
            for day in days
        ]
        write_parquet(tmp_path / "landing" / f"{batch_id}.parquet", rows, "api_replies")
        run = StreamRun(str(tmp_path / "checkpoint"), once=True)
        return live_tables.keep_feed_outages(
            spark, str(tmp_path / "landing"), str(tmp_path / "out"), run, "day"
        )

    ingest_batch(1, *range(1, 8))
    ingest_batch(2, 8)
    with mock.patch.object(
        PeriodTable, "read", autospec=True, side_effect=PeriodTable.read
    ) as mock_read:
        outages_df = ingest_batch(3, 9)
    assert (
        min(period for call in mock_read.call_args_list[:-1] for period in call.args[1])
        == "2018-01-07"
    )
    assert_same_rows(
        outages_df.select("station_code", "seconds"),
        [(1, 86_400)] * 6 + [(2, 8 * 86_400)],
    )


def test_retries_are_deduplicated_regardless_of_lateness(spark, tmp_path):
    run = StreamRun(str(tmp_path / "checkpoint"), once=True)
    landing = tmp_path / "landing"
    polls = [("2018-01-01 10:30", "1"), ("2020-01-01", "1"), ("2018-01-01 10:40", "2")]
    for reply_id, (fetched_at, pm10) in enumerate(polls):
        reply = (
            reply_id,
            "air",
            "hourly",
            1,
            at(fetched_at),
            air_payload(("2018-01-01 10:00", pm10)),
        )
        write_parquet(landing / f"{reply_id}.parquet", [reply], "api_replies")
        log_df = live_tables.log_air_hours_without_retries(
            spark, str(landing), str(tmp_path / "log"), run
        )
    assert_same_rows(
        log_df.select("datehour", "pm10"),
        [("2018-01-01 10", "1"), ("2018-01-01 10", "2")],
    )


def test_backlog_is_fully_processed_across_micro_batches(spark, tmp_path):
    for reply_id in range(FILES_PER_BATCH + 1):
        write_parquet(
            tmp_path / "landing" / f"{reply_id}.parquet",
            [(reply_id,)],
            "reply_id bigint",
        )
    run = StreamRun(str(tmp_path / "checkpoint"), once=True)
    batch_sizes = []
    run.process(
        run.replies(spark, str(tmp_path / "landing")),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        "1 hour",
    )
    assert batch_sizes == [FILES_PER_BATCH, 1]


def test_streams_raw_spectrometer_files(spark, tmp_path):
    landing = tmp_path / "spectra"
    output_path = str(tmp_path / "out")
    rejects_path = tmp_path / "out.rejects"
    (landing / "7").mkdir(parents=True)
    make_edge_case_day_folder(tmp_path / "20180601")
    run = StreamRun(str(tmp_path / "checkpoint"), interval="1 second")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            live_tables.keep_spectral_half_hours, spark, str(landing), output_path, run
        )
        wait_until(lambda: spark.streams.active or future.done())
        (tmp_path / "20180601").rename(landing / "7" / "20180601")
        wait_until(lambda: rejects_path.exists() or future.done())
        run.stop.set()
        future.result()
    slots_df = live_tables.keep_spectral_half_hours(
        spark, str(landing), output_path, StreamRun(run.checkpoint, once=True)
    )
    assert_same_rows(
        slots_df.groupBy("slot", "mean_cct").sum("files"),
        [("2018-06-01 12:00", 5000.0, 3)],
    )
    assert_same_rows(
        spark.read.parquet(str(rejects_path)).select("reason"),
        [("empty file",), ("unreadable file",)],
    )


@pytest.mark.parametrize(
    ("now", "minutes"), [("02:29", 1), ("02:30", 180), ("23:45", 165), ("12:00", 150)]
)
def test_forecasts_are_logged_half_an_hour_after_each_issue(now, minutes):
    assert (
        loggers.seconds_to_next_request(at(f"2018-11-20 {now}").timestamp())
        == 60 * minutes
    )

"""Air, UV index and forecast loggers, which append the current reading of each incoming reply to a Parquet log."""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from daylume.functions import clock
from daylume.operators.evaluation import cached, ensure_parallelism
from daylume.operators.reshape import conform_to_schema
from daylume.sinks.sql import SqlTable
from daylume.sinks.tables import append_idempotent, read_log, rejects_path
from daylume.sources import replies
from daylume.sources.screening import ValidationResult
from daylume.sources.stations import ALL_STATIONS, StationSelector, filter_by_stations
from daylume.streaming.landing import StreamRun


@dataclass(frozen=True)
class LoggerConfig:
    """A logger's reply filter, parser, output schema and trigger interval. A ``term`` of None matches any term."""

    feed: str
    term: str | None
    parse: Callable[[DataFrame], ValidationResult]
    schema: str
    interval: str

    def select(self, replies_df: DataFrame) -> DataFrame:
        """Return the replies that match this logger's feed and term."""
        feed_df = replies_df.filter(col("feed") == self.feed)
        return (
            feed_df if self.term is None else feed_df.filter(col("term") == self.term)
        )

    def append(
        self,
        batch_df: DataFrame,
        log: str,
        batch_token: str,
        sql_table: SqlTable | None = None,
    ) -> None:
        """Append a batch of this logger's replies to the log and record the rejects. Idempotent per ``batch_token``."""
        result = self.parse(ensure_parallelism(batch_df, "reply_id")).narrowed(
            self.schema
        )
        with cached(result.rows):
            valid_df = conform_to_schema(result.accepted, self.schema)
            append_idempotent(valid_df, log, batch_token)
            append_idempotent(result.rejected, rejects_path(log), batch_token)
            if sql_table is not None:
                sql_table.append_missing(valid_df, "reply_id")

    def follow(
        self,
        stream: DataFrame,
        log: str,
        run: StreamRun,
        sql_table: SqlTable | None = None,
    ) -> DataFrame:
        """Write a stream of replies to the log, and return the log's contents at the end of the run."""
        run.process(
            self.select(stream),
            lambda batch_df, batch_token: self.append(
                batch_df, log, batch_token, sql_table
            ),
            self.interval,
        )
        return read_log(stream.sparkSession, log, self.schema)


def _filter_current_slots(uvi_replies: DataFrame) -> ValidationResult:
    return replies.uvi_items(uvi_replies).transform(
        lambda items_df: items_df.filter(
            isnotnull("reason") | replies.is_current_slot()
        )
    )


AIR_LOGGER = LoggerConfig(
    "air", "hourly", replies.latest_air_item, replies.AIR_LOG_SCHEMA, "1 hour"
)
UVI_LOGGER = LoggerConfig(
    "uvi", "10min", _filter_current_slots, replies.UVI_LOG_SCHEMA, "10 minutes"
)
FORECAST_LOGGER = LoggerConfig(
    "forecast", None, replies.current_forecast, replies.FORECAST_LOG_SCHEMA, "3 hours"
)


def log_air_hours(
    spark: SparkSession,
    landing: str,
    log: str,
    run: StreamRun,
    stations: StationSelector = ALL_STATIONS,
    station_list: str | None = None,
    sql_table: SqlTable | None = None,
) -> DataFrame:
    """Append the latest hour of each hourly air reply to a log, and to a SQL table if one is given."""
    return AIR_LOGGER.follow(
        filter_by_stations(run.replies(spark, landing), stations, station_list),
        log,
        run,
        sql_table,
    )


def log_uvi_slots(
    spark: SparkSession,
    landing: str,
    log: str,
    run: StreamRun,
    stations: StationSelector = ALL_STATIONS,
    station_list: str | None = None,
) -> DataFrame:
    """For each ten-minute UV index reply, append the reading for the slot in which the reply was fetched."""
    return UVI_LOGGER.follow(
        filter_by_stations(run.replies(spark, landing), stations, station_list),
        log,
        run,
    )


def log_forecasts(
    spark: SparkSession,
    landing: str,
    log: str,
    run: StreamRun,
    stations: StationSelector = ALL_STATIONS,
    station_list: str | None = None,
) -> DataFrame:
    """Append one wide row per forecast reply, running at startup and then half an hour after each issue time.

    Spark aligns processing-time triggers to midnight UTC, which misses those times. Unless the run sets its own
    interval, the stream is therefore run with an ``availableNow`` trigger at each of them.
    """
    stream = filter_by_stations(run.replies(spark, landing), stations, station_list)
    if run.once or run.interval:
        return FORECAST_LOGGER.follow(stream, log, run)
    while True:
        log_df = FORECAST_LOGGER.follow(stream, log, replace(run, once=True))
        if run.stop.wait(seconds_to_next_request(time.time())):
            return log_df


def seconds_to_next_request(unix_time: float) -> float:
    """Return the seconds from ``unix_time`` until the next 02:30, 05:30, ... 23:30 local time."""
    first_request_offset = (
        clock.FIRST_ISSUE_HOUR * 3600 + clock.REQUEST_DELAY_MINUTES * 60
    )
    interval_seconds = clock.ISSUE_INTERVAL_HOURS * 3600
    return (
        interval_seconds
        - (unix_time + clock.UTC_OFFSET_SECONDS - first_request_offset)
        % interval_seconds
    )

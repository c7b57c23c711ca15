"""Incrementally maintained tables that stay correct regardless of input order, batching or lateness.

Each job returns the contents of its table at the end of the run. Any additional state is stored in the table's
``_state`` folder, which Parquet readers skip.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    equal_null,
    lit,
    map_from_arrays,
    substring,
    timestamp_seconds,
    unix_seconds,
)

from daylume.analysis.feeds import ITEM_ORDER, get_published_uv_index
from daylume.analysis.spectra import summarize
from daylume.functions import clock
from daylume.functions.grades import PM10_LIMITS, particulate_level
from daylume.functions.numbers import to_number
from daylume.operators.evaluation import disable_broadcast, ensure_parallelism
from daylume.operators.latest import get_latest_per_key
from daylume.operators.reshape import conform_to_schema
from daylume.operators.timeline import explode_tick_range, with_previous_value
from daylume.sinks.period_table import DEFAULT_GRAIN, Grain, PeriodTable
from daylume.sinks.tables import rejects_path
from daylume.sources.replies import AIR_READING_SCHEMA, air_items
from daylume.sources.screening import ValidationResult
from daylume.sources.spectrometer import get_timed_spectra
from daylume.streaming.landing import StreamRun
from daylume.streaming.loggers import AIR_LOGGER, FORECAST_LOGGER, UVI_LOGGER
from daylume.streaming.successions import IncrementalLagTable

# Polling interval of each feed in seconds. A gap longer than OUTAGE_FACTOR times the interval is an outage.
POLLING_SECONDS = {"air": 3600, "uvi": 600, "forecast": 10800}
OUTAGE_FACTOR = 1.5

HALF_HOUR_QUANTITIES = ("illum", "cct", "swr", "uvi")


def keep_distinct_air_log(
    spark: SparkSession,
    landing: str,
    log: str,
    run: StreamRun,
    grain: Grain = DEFAULT_GRAIN,
) -> DataFrame:
    """Log every hour of every air reply, deduplicating on write so that the log never needs compaction."""
    return _append_distinct_to_log(
        run.replies(spark, landing).filter(col("feed") == "air"),
        air_items,
        log,
        run,
        grain,
    )


def log_air_hours_without_retries(
    spark: SparkSession,
    landing: str,
    log: str,
    run: StreamRun,
    grain: Grain = DEFAULT_GRAIN,
) -> DataFrame:
    """Log the latest hour of each hourly air reply, skipping rows that are already in the log.

    Rows are deduplicated against only the partitions that the batch's own hours fall in, so the result does not
    depend on when, or how late, replies are ingested.
    """
    return _append_distinct_to_log(
        AIR_LOGGER.select(run.replies(spark, landing)),
        AIR_LOGGER.parse,
        log,
        run,
        grain,
    )


def keep_current_uvi(
    spark: SparkSession,
    landing: str,
    table: str,
    run: StreamRun,
    grain: Grain = DEFAULT_GRAIN,
) -> DataFrame:
    """Upsert the latest valid UV index for each station and slot, including late and revised readings."""
    schema = "station_code bigint, minute string, uvi double, reply_id bigint, fetched_at timestamp, position int"
    uvi_table = PeriodTable(spark, table, schema, col("minute"), grain)

    def process_batch(batch_df: DataFrame, _batch_token: str) -> None:
        readings_df = get_published_uv_index(
            ensure_parallelism(batch_df, "reply_id")
        ).select("*", clock.minute_column())
        uvi_table.upsert(readings_df, ["station_code", "minute"], ITEM_ORDER)

    run.process(
        run.replies(spark, landing).filter(col("feed") == "uvi"),
        process_batch,
        UVI_LOGGER.interval,
    )
    return uvi_table.read().drop("fetched_at", "position")


def keep_spectral_half_hours(
    spark: SparkSession,
    landing: str,
    table: str,
    run: StreamRun,
    grain: Grain = DEFAULT_GRAIN,
) -> DataFrame:
    """Maintain half-hourly light and UV aggregates per station as spectrometer files arrive.

    Each file's four metrics are stored once, keyed by file path, so a replayed batch is not double counted.
    """
    metric_columns = ", ".join(f"{name} double" for name in HALF_HOUR_QUANTITIES)
    mean_columns = ", ".join(f"mean_{name} double" for name in HALF_HOUR_QUANTITIES)
    key_columns = "station_code bigint, slot string"
    slot = col("slot")
    agg_table = PeriodTable(
        spark,
        table,
        f"{key_columns}, files bigint, {mean_columns}, max_uvi double",
        slot,
        grain,
    )
    metrics_table = agg_table.companion(
        "files", f"{key_columns}, file_path string, {metric_columns}", slot
    )

    def process_batch(batch_df: DataFrame, _batch_token: str) -> None:
        spectra_df = get_timed_spectra(ensure_parallelism(batch_df, "file_path"))
        summary_df = summarize(
            spectra_df, ["file_path", "station_code", "second_no"], HALF_HOUR_QUANTITIES
        )
        slot_start = clock.format_minute(
            clock.round_down(clock.floor_div(col("second_no"), 60), 30)
        )
        updated_periods = metrics_table.insert_missing(
            summary_df.withColumn("slot", slot_start), ["file_path"]
        )
        by_slot = metrics_table.read(updated_periods).groupBy("station_code", "slot")
        means = (avg(name).alias(f"mean_{name}") for name in HALF_HOUR_QUANTITIES)
        agg_table.replace(
            updated_periods,
            by_slot.agg(
                count("*").alias("files"), *means, F.max("uvi").alias("max_uvi")
            ),
        )

    run.process_spectro_files(
        spark, landing, process_batch, "1 minute", rejects_path(table)
    )
    return agg_table.read()


def keep_air_level_changes(
    spark: SparkSession,
    landing: str,
    table: str,
    run: StreamRun,
    grain: Grain = DEFAULT_GRAIN,
) -> DataFrame:
    """Record each station's first PM10 level and every later change. Late replies can add or retract changes."""
    datehour = col("datehour")
    reading_columns = "station_code bigint, datehour string, pm10 double"
    changes_table = PeriodTable(
        spark,
        table,
        f"{reading_columns}, previous_level int, level int",
        datehour,
        grain,
    )

    def detect_level_changes(readings_df: DataFrame) -> DataFrame:
        levels_df = readings_df.withColumn(
            "level", particulate_level(col("pm10"), PM10_LIMITS)
        )
        lagged_df = with_previous_value(
            levels_df, ["station_code"], "hour_no", "level", "previous_level"
        )
        return lagged_df.filter(~equal_null("level", "previous_level"))

    schema = f"{reading_columns}, hour_no bigint, fetched_at timestamp, reply_id bigint"
    lag_table = IncrementalLagTable(
        changes_table,
        schema,
        datehour,
        ["station_code"],
        "hour_no",
        detect_level_changes,
    )

    def process_batch(batch_df: DataFrame, _batch_token: str) -> None:
        parsed_df = AIR_LOGGER.parse(ensure_parallelism(batch_df, "reply_id")).accepted
        valid_df = parsed_df.withColumn("pm10", to_number(col("pm10"))).filter(
            col("pm10") >= 0
        )
        keys = ["station_code", "hour_no"]
        order_by = ["fetched_at", "reply_id"]
        lag_table.refresh(
            lag_table.readings.upsert(
                get_latest_per_key(conform_to_schema(valid_df, schema), keys, order_by),
                keys,
                order_by,
            )
        )

    run.process(
        AIR_LOGGER.select(run.replies(spark, landing)),
        process_batch,
        AIR_LOGGER.interval,
    )
    return changes_table.read()


def keep_feed_outages(
    spark: SparkSession,
    landing: str,
    table: str,
    run: StreamRun,
    grain: Grain = DEFAULT_GRAIN,
) -> DataFrame:
    """Record each gap in which a feed sent no reply for a station. A late reply splits or removes its outage."""
    keys = ["feed", "station_code"]
    key_columns = "feed string, station_code bigint"
    schema = f"{key_columns}, last_seen timestamp, next_seen timestamp, seconds bigint"
    outages_table = PeriodTable(
        spark, table, schema, _local_date(col("next_seen")), grain
    )
    poll_interval = map_from_arrays(
        lit(list(POLLING_SECONDS)), lit(list(POLLING_SECONDS.values()))
    )[col("feed")]

    def detect_outages(polls_df: DataFrame) -> DataFrame:
        lagged_df = with_previous_value(
            polls_df, keys, "second", "second", "previous", block=clock.SECONDS_PER_DAY
        )
        return lagged_df.select(
            *keys,
            timestamp_seconds("previous").alias("last_seen"),
            timestamp_seconds("second").alias("next_seen"),
            (col("second") - col("previous")).alias("seconds"),
        ).filter(col("seconds") > OUTAGE_FACTOR * poll_interval)

    poll_date = _local_date(timestamp_seconds("second"))
    lag_table = IncrementalLagTable(
        outages_table,
        f"{key_columns}, second bigint",
        poll_date,
        keys,
        "second",
        detect_outages,
    )

    def process_batch(polls_df: DataFrame, _batch_token: str) -> None:
        lag_table.refresh(
            lag_table.readings.insert_missing(polls_df.distinct(), polls_df.columns)
        )

    replies_stream = run.replies(spark, landing).filter(
        col("feed").isin(*POLLING_SECONDS)
    )
    run.process(
        replies_stream.select(*keys, unix_seconds("fetched_at").alias("second")),
        process_batch,
        UVI_LOGGER.interval,
    )
    return outages_table.read()


def keep_uvi_with_forecast(
    spark: SparkSession,
    uvi_landing: str,
    forecast_landing: str,
    table: str,
    run: StreamRun,
    grain: Grain = DEFAULT_GRAIN,
) -> DataFrame:
    """Join each logged UV index reading to its latest sky and rain forecast, regardless of which arrives first.

    Each forecast is exploded to the three hours it covers, and only the latest per hour is kept. This turns a range
    join into an equi-join on the hour, with at most one match per reading.
    """
    reading_columns = (
        "reply_id bigint, position int, station_code bigint, minute string, tuvi string"
    )
    forecast_columns = (
        "forecast_reply_id bigint, datehour string, sky string, pop string"
    )
    joined_table = PeriodTable(
        spark, table, f"{reading_columns}, {forecast_columns}", col("minute"), grain
    )
    readings_table = joined_table.companion("readings", reading_columns, col("minute"))
    hourly_schema = (
        f"station_code bigint, hour string, fetched_at timestamp, {forecast_columns}"
    )
    forecasts_table = joined_table.companion("forecasts", hourly_schema, col("hour"))
    join_keys = ["station_code", "hour"]
    order_by = ["fetched_at", "forecast_reply_id"]

    def process_batch(batch_df: DataFrame, _batch_token: str) -> None:
        hour = col("hour_no")
        uvi_df = UVI_LOGGER.parse(
            ensure_parallelism(UVI_LOGGER.select(batch_df), "reply_id")
        ).accepted
        forecasts_df = (
            FORECAST_LOGGER.parse(
                ensure_parallelism(FORECAST_LOGGER.select(batch_df), "reply_id")
            )
            .accepted.filter(col("sky") != "")
            .withColumn(
                "hour_no",
                explode_tick_range(hour, hour + clock.ISSUE_INTERVAL_HOURS - 1),
            )
            .withColumns(
                {
                    "hour": clock.format_datehour(hour),
                    "forecast_reply_id": col("reply_id"),
                }
            )
        )
        updated_periods = {
            *readings_table.insert_missing(
                uvi_df.select("*", clock.minute_column()), ["reply_id", "position"]
            ),
            *forecasts_table.upsert(
                get_latest_per_key(
                    conform_to_schema(forecasts_df, hourly_schema), join_keys, order_by
                ),
                join_keys,
                order_by,
            ),
        }
        readings_df = readings_table.read(updated_periods).withColumn(
            "hour", substring("minute", 1, len("yyyy-MM-dd HH"))
        )
        joined_table.replace(
            updated_periods,
            readings_df.join(
                disable_broadcast(forecasts_table.read(updated_periods)),
                join_keys,
                "left",
            ),
        )

    uvi_stream = UVI_LOGGER.select(run.replies(spark, uvi_landing))
    forecast_stream = FORECAST_LOGGER.select(run.replies(spark, forecast_landing))
    run.process(
        uvi_stream.unionByName(forecast_stream), process_batch, UVI_LOGGER.interval
    )
    return joined_table.read()


def _append_distinct_to_log(
    replies_stream: DataFrame,
    parse: Callable[[DataFrame], ValidationResult],
    log: str,
    run: StreamRun,
    grain: Grain,
) -> DataFrame:
    schema = f"station_code bigint, {AIR_READING_SCHEMA}"
    log_table = PeriodTable(
        replies_stream.sparkSession, log, schema, col("datehour"), grain
    )

    def process_batch(batch_df: DataFrame, _batch_token: str) -> None:
        distinct_df = conform_to_schema(
            parse(ensure_parallelism(batch_df, "reply_id")).accepted, schema
        ).distinct()
        log_table.insert_missing(distinct_df, distinct_df.columns)

    run.process(replies_stream, process_batch, AIR_LOGGER.interval)
    return log_table.read()


def _local_date(timestamp: Column) -> Column:
    return clock.format_date(clock.local_day(timestamp))

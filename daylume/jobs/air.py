"""Jobs that load and publish confirmed and realtime air quality data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnull, lit

from daylume.analysis import air
from daylume.functions.clock import datehour_column
from daylume.operators.evaluation import cached
from daylume.operators.reshape import conform_to_schema
from daylume.sinks.period_table import DEFAULT_GRAIN, Grain, PeriodTable
from daylume.sinks.sql import IfExists, SqlTable
from daylume.sinks.tables import (
    WriteMode,
    rejects_path,
    write_log,
    write_rejects,
    write_validated,
    write_table,
)
from daylume.sources.air_final import (
    AIR_FINAL_SCHEMA,
    AIR_MEASURES,
    in_stored_form,
    parse_air_exports,
    validate_workbook_rows,
)
from daylume.sources.files import Source, read_export_files
from daylume.sources.replies import (
    AIR_ITEM_SCHEMA,
    AIR_READING_SCHEMA,
    REPLY_REJECTS_SCHEMA,
    air_items,
    latest_air_item,
)
from daylume.sources.stations import ALL_STATIONS, StationSelector, filter_by_stations
from daylume.sources.tables import read_with_raw_schema, read_replies

_MEASURES_SCHEMA = ", ".join(f"{name} double" for name in AIR_MEASURES)
AIR_SERIES_SCHEMA = (
    f"station_code bigint, datehour string, location string, {_MEASURES_SCHEMA}"
)
BEST_KNOWN_SCHEMA = (
    f"station_code bigint, datehour string, source string, {_MEASURES_SCHEMA}"
)


def load_air_workbooks(
    spark: SparkSession, workbook_rows: str, output: str
) -> DataFrame:
    """Combine the rows of all confirmed workbooks into one table with calendar hours and full locations."""
    validated = validate_workbook_rows(
        read_with_raw_schema(spark, workbook_rows, "air_hourly")
    )
    write_rejects(validated, rejects_path(output))
    return write_table(in_stored_form(validated.accepted), output, AIR_FINAL_SCHEMA)


def load_air_exports(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Load CSV exports of confirmed workbooks, whose column layouts differ, into one typed table."""
    files_df = read_export_files(spark, source, "air")
    validated = (
        parse_air_exports(files_df).transform(in_stored_form).narrowed(AIR_FINAL_SCHEMA)
    )
    return write_validated(
        validated,
        lambda df: write_table(df, output, AIR_FINAL_SCHEMA),
        rejects_path(output),
    )


def build_air_series(spark: SparkSession, workbook_rows: str, output: str) -> DataFrame:
    """Write one validated row per station and hour, keeping the latest revision."""
    return write_table(
        validate_air_hours(spark, workbook_rows, rejects_path(output)),
        output,
        AIR_SERIES_SCHEMA,
    )


def validate_air_hours(
    spark: SparkSession, workbook_rows: str, rejects_output: str
) -> DataFrame:
    """Write workbook rows with invalid keys to ``rejects_output`` and return the hourly series of the valid rows."""
    raw_df = read_with_raw_schema(spark, workbook_rows, "air_hourly")
    write_rejects(air.validate_keys(raw_df), rejects_output)
    return conform_to_schema(
        air.build_hourly_series(raw_df).select("*", datehour_column()),
        AIR_SERIES_SCHEMA,
    )


def backfill_air_log(
    spark: SparkSession,
    replies: str,
    log: str,
    stations: StationSelector = ALL_STATIONS,
    station_list: str | None = None,
    term: str | None = None,
    mode: WriteMode = "append",
) -> DataFrame:
    """Backfill the realtime log with every hour in the captured API replies, optionally filtered by ``term``."""
    replies_df = filter_by_stations(
        read_replies(spark, replies, "air"), stations, station_list
    )
    if term is not None:
        replies_df = replies_df.filter(col("term") == term)
    items = air_items(replies_df).narrowed(AIR_ITEM_SCHEMA)
    with cached(items.rows):
        reply_status_df = items.rows.groupBy(
            "reply_id", "term", "station_code", "fetched_at"
        ).agg(bool_or(isnull("reason")).alias("usable"))
        rejected_df = reply_status_df.filter(~col("usable")).withColumn(
            "reason", lit("no usable items")
        )
        write_table(rejected_df, rejects_path(log), REPLY_REJECTS_SCHEMA, mode)
        return write_log(items.accepted, log, AIR_ITEM_SCHEMA, mode)


def publish_air_history(
    spark: SparkSession,
    replies: str,
    sql_table: SqlTable,
    if_exists: IfExists = "replace",
) -> None:
    """Write every hour in the realtime replies with a daily or longer term to a SQL table."""
    history_df = read_replies(spark, replies, "air").filter(col("term") != "hourly")
    sql_table.write(
        conform_to_schema(air_items(history_df).accepted, AIR_READING_SCHEMA),
        if_exists,
        "datehour",
    )


def publish_air_hours(
    spark: SparkSession,
    replies: str,
    sql_table: SqlTable,
    if_exists: IfExists = "append",
) -> None:
    """Write the latest hour of each hourly realtime reply to a SQL table."""
    hourly_df = read_replies(spark, replies, "air").filter(col("term") == "hourly")
    sql_table.write(
        conform_to_schema(latest_air_item(hourly_df).accepted, AIR_READING_SCHEMA),
        if_exists,
        "datehour",
    )


def merge_best_known_air(
    spark: SparkSession,
    table: str,
    replies: str | None = None,
    workbook_rows: str | None = None,
    grain: Grain = DEFAULT_GRAIN,
) -> DataFrame:
    """Upsert realtime replies, confirmed workbook rows or both into the best-known air quality table.

    Confirmed rows take precedence over provisional ones, then the latest ``stated_at`` wins. The precedence columns
    are stored with each row, so merges are order-independent, idempotent and safe to retry after a failure.
    """
    schema = f"{BEST_KNOWN_SCHEMA}, stated_at timestamp, reply_id bigint"
    target_table = PeriodTable(spark, table, schema, col("datehour"), grain)

    def upsert(df: DataFrame, source: str, time_col: str) -> None:
        updates_df = df.select(
            "*",
            datehour_column(),
            lit(source).alias("source"),
            col(time_col).alias("stated_at"),
        )
        precedence_cols = [
            col("source") == "final",
            "stated_at",
            "reply_id",
            *AIR_MEASURES,
        ]
        target_table.upsert(updates_df, ["station_code", "datehour"], precedence_cols)

    if replies is not None:
        upsert(
            air.build_provisional_series(
                air_items(read_replies(spark, replies, "air")).accepted
            ),
            "realtime",
            "fetched_at",
        )
    if workbook_rows is not None:
        confirmed_df = air.build_hourly_series(
            read_with_raw_schema(spark, workbook_rows, "air_hourly"), AIR_MEASURES
        )
        upsert(confirmed_df.withColumn("reply_id", lit(None)), "final", "issued_at")
    return conform_to_schema(target_table.read(), BEST_KNOWN_SCHEMA)

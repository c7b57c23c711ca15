"""Queries on sun times and positions parsed from the captured almanac pages."""

from pyspark.sql import DataFrame, SparkSession

from daylume.analysis import sun
from daylume.archive import Archive
from daylume.jobs import sun as jobs
from daylume.sinks.sql import SqlTable, create_scratch_table
from daylume.workspace import new_scratch_path


def sun_riseset_load(
    spark: SparkSession, folder: str, sql_table: SqlTable | None = None
) -> DataFrame:
    """Append sunrise, culmination and sunset times from every parsable page to a SQL table and return the table."""
    table = sql_table or create_scratch_table(spark, "sun_times")
    rejects_path = new_scratch_path(spark, "page-rejects")
    return jobs.load_sun_times(
        spark, Archive(spark, folder).path("sun_pages"), table, rejects_path
    )


def sun_angle_hourly_load(
    spark: SparkSession, folder: str, sql_table: SqlTable | None = None
) -> DataFrame:
    """Append all hourly sun positions, in decimal degrees, to a SQL table and return the table."""
    table = sql_table or create_scratch_table(spark, "sun_hourly")
    rejects_path = new_scratch_path(spark, "page-rejects")
    return jobs.load_hourly_sun_positions(
        spark, Archive(spark, folder).path("sun_pages"), table, rejects_path
    )


def sun_angle_minutely_load(
    spark: SparkSession, folder: str, sql_table: SqlTable | None = None
) -> DataFrame:
    """Append all per-minute sun positions, in decimal degrees, to a SQL table and return the table."""
    table = sql_table or create_scratch_table(spark, "sun_minutely")
    rejects_path = new_scratch_path(spark, "page-rejects")
    return jobs.load_minutely_sun_positions(
        spark, Archive(spark, folder).path("sun_pages"), table, rejects_path
    )


def sun_riseset_csv_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Export each station's daily sun times to CSV, convert them to Parquet and return the result."""
    csv_path = new_scratch_path(spark, "sun-times-csv")
    jobs.export_sun_times(spark, Archive(spark, folder).path("sun_pages"), csv_path)
    return jobs.convert_sun_times(spark, csv_path, new_scratch_path(spark, "sun-times"))


def sun_page_backlog(
    spark: SparkSession,
    folder: str,
    first_date: str = "2017-01-01",
    last_date: str = "2020-12-31",
) -> DataFrame:
    """Find the station-days whose sunrise page still needs fetching, so that an interrupted crawl can resume."""
    return sun.find_missing_days(
        Archive(spark, folder).pages("riseset"), first_date, last_date
    )


def sun_minute_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each station-day's crawl of per-minute sun positions and return the minutes to refetch."""
    return sun.find_missing_minutes(Archive(spark, folder).pages("minutely"))

"""Calendar keys and flags for joining and grouping the sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_date

from daylume.functions import clock, timetext
from daylume.functions.grades import season, season_of_date, season_of_day


def with_calendar(df: DataFrame, day_no: Column, clear_days_df: DataFrame) -> DataFrame:
    """Add ``day_no``, ``season`` and ``clean_day`` (1 if the day is listed as cloudless, otherwise 0).

    ``clear_days_df`` is deduplicated before the join, so repeated dates do not multiply rows.
    """
    clear_day_flags_df = clear_days_df.groupBy(
        unix_date("clear_date").alias("day_no")
    ).agg(lit(1).alias("clean_day"))
    return (
        df.withColumn("day_no", day_no)
        .join(clear_day_flags_df, "day_no", "left")
        .withColumns(
            {
                "season": season_of_day(col("day_no")),
                "clean_day": coalesce("clean_day", lit(0)),
            }
        )
    )


def with_datetime_parts(df: DataFrame, column: str = "datetime") -> DataFrame:
    """Add the components of a datetime string without validation. A malformed one nulls only its derived columns."""
    date, time = col("date"), col("time")
    return (
        df.withColumns(
            {
                "date": timetext.date_part(col(column)),
                "time": timetext.time_part(col(column)),
            }
        )
        .withColumns(
            {
                "year": timetext.year(date),
                "month": timetext.month(date),
                "day": timetext.day(date),
                "hour": timetext.hour(time),
                "minute": timetext.minute(time),
                "month_text": timetext.month_text(date),
                "year_month": timetext.year_month(date),
                "datehour": timetext.join_datehour(date, time),
                "rejoined": timetext.join_datetime(date, time),
            }
        )
        .withColumn("season", season(col("month")))
    )


def build_time_join_keys(datetime: Column) -> list[Column]:
    """Derive string join keys for the minute, time-slot and hourly tables from a ``yyyy-MM-dd HH:mm:ss`` string."""
    minute = timetext.drop_seconds(datetime)
    time = timetext.time_part(minute)
    return [
        minute.alias("minute"),
        timetext.clock_slot(time, 10).alias("slot_10min"),
        timetext.clock_slot(time, 30).alias("slot_30min"),
        timetext.hour_of_datetime(minute).alias("hour"),
        timetext.join_datehour(timetext.date_part(minute), time).alias("datehour"),
        season_of_date(minute).alias("season"),
    ]


def local_time_keys(timestamp: Column) -> list[Column]:
    """Derive minute keys, 10- and 30-minute slots, and forecast issue and request times from a capture timestamp."""
    minute = clock.local_minute(timestamp)
    issue_hour = clock.last_issue_hour(clock.floor_div(minute, 60))
    request_minute = issue_hour * 60 + clock.REQUEST_DELAY_MINUTES
    return [
        clock.format_minute(clock.utc_minute(timestamp)).alias("utc_minute"),
        clock.format_minute(minute).alias("local_minute"),
        clock.format_clock(clock.round_down(minute, 10)).alias("slot_10min"),
        clock.format_clock(clock.round_down(minute, 30)).alias("slot_30min"),
        clock.format_compact_date(issue_hour).alias("base_date"),
        clock.format_full_hour(issue_hour).alias("base_time"),
        clock.format_minute(request_minute).alias("request_minute"),
        clock.format_minute(request_minute + 60 * clock.ISSUE_INTERVAL_HOURS).alias(
            "next_request_minute"
        ),
    ]

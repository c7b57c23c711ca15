"""Parse captured JSON replies from the three polled APIs: realtime air quality, UV index and forecast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnull,
    like,
    lit,
    posexplode,
    posexplode_outer,
    reverse,
    substring,
    transform,
    when,
)

from daylume.functions import clock
from daylume.functions.payloads import parse_json
from daylume.operators.evaluation import compute_once
from daylume.sources.screening import ValidationResult

# Maps the JSON fields of a realtime air item to log column names.
AIR_FIELDS = {
    "khaiGrade": "khai_grade",
    "khaiValue": "khai_value",
    "no2Value": "no2",
    "coValue": "co",
    "o3Value": "o3",
    "so2Value": "so2",
    "pm10Value": "pm10",
    "pm25Value": "pm25",
}
# Precipitation probability and type, humidity, sky cover, temperature, and wind (eastward, direction, northward, speed).
FORECAST_CATEGORIES = ("POP", "PTY", "REH", "SKY", "T3H", "UUU", "VEC", "VVV", "WSD")
LOGGED_LEAD_HOURS = 4


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


AIR_READING_SCHEMA = _string_fields_ddl("station", "datehour", *AIR_FIELDS.values())
AIR_ITEM_SCHEMA = (
    f"reply_id bigint, position int, station_code bigint, {AIR_READING_SCHEMA}"
)
AIR_LOG_SCHEMA = f"reply_id bigint, station_code bigint, {AIR_READING_SCHEMA}"
UVI_LOG_SCHEMA = f"reply_id bigint, position int, station_code bigint, {_string_fields_ddl('date', 'time', 'site_code', 'tuvi')}"
FORECAST_LOG_SCHEMA = f"reply_id bigint, station_code bigint, {_string_fields_ddl('datehour', *map(str.lower, FORECAST_CATEGORIES))}"
REPLY_REJECTS_SCHEMA = "reply_id bigint, term string, station_code bigint, fetched_at timestamp, reason string"

_AIR_PAYLOAD_SCHEMA = f"struct<parm struct<stationName string>, list array<struct<{_string_fields_ddl('dataTime', *AIR_FIELDS)}>>>"
_UVI_PAYLOAD_SCHEMA = f"struct<timeseries array<struct<{_string_fields_ddl('uvb_date', 'site_code', 'tuvi')}>>>"
_FORECAST_ITEM_SCHEMA = _string_fields_ddl(
    "baseDate", "baseTime", "fcstDate", "fcstTime", "category", "fcstValue"
)
_FORECAST_PAYLOAD_SCHEMA = f"struct<response struct<body struct<items struct<item array<struct<{_FORECAST_ITEM_SCHEMA}>>>>>>"

_REPLY_ORIGIN_COLUMNS = ("reply_id", "term", "station_code", "fetched_at")


def air_items(replies: DataFrame) -> ValidationResult:
    """Explode realtime air replies into one row per hourly item, with its ``position``. Values remain raw strings."""
    items_df = _parse_air_replies(replies).select(
        "*", posexplode_outer("items").alias("position", "item")
    )
    return _validate_air_readings(items_df, [*_REPLY_ORIGIN_COLUMNS, "position"])


def latest_air_item(replies: DataFrame) -> ValidationResult:
    """Return the latest hourly item of each realtime air reply. Ties go to the first item in the list."""
    sort_keys = transform(
        "items", lambda item, i: array(clock.parse_hour_ending(item["dataTime"]), -i)
    )
    latest_item = get("items", (-array_max(sort_keys)[1]).cast("int"))
    return _validate_air_readings(
        _parse_air_replies(replies).withColumn("item", latest_item),
        _REPLY_ORIGIN_COLUMNS,
    )


def uvi_items(replies: DataFrame) -> ValidationResult:
    """Explode UV index replies into ten-minute slots with ``position`` and ``minute_no``. Values remain strings."""
    items_df = _with_items(
        replies, parse_json(col("payload"), _UVI_PAYLOAD_SCHEMA)["timeseries"]
    ).select("*", posexplode_outer("items").alias("position", "item"))
    compact_time = col("item.uvb_date")
    slots_df = compute_once(
        items_df.drop("items"), minute_no=clock.parse_compact_minute(compact_time)
    ).select(
        "*",
        clock.punctuate_date(compact_time).alias("date"),
        clock.format_compact_time(compact_time).alias("time"),
        "item.site_code",
        "item.tuvi",
    )
    return _validate_items(
        slots_df.drop("item"), "minute_no", [*_REPLY_ORIGIN_COLUMNS, "position"]
    )


def is_current_slot() -> Column:
    """Return whether a UV index item belongs to the ten-minute slot in which its reply was fetched."""
    return col("minute_no") == clock.round_down(
        clock.local_minute(col("fetched_at")), 10
    )


def extract_forecast_items(
    replies: DataFrame, categories: Sequence[str] = FORECAST_CATEGORIES
) -> DataFrame:
    """Extract items in the given categories, with ``base_hour_no``, ``hour_no``, ``category`` and a string ``value``."""

    def to_compact_hour(date_col: str, time_col: str) -> Column:
        hour = when(like(time_col, lit("__00")), substring(time_col, 1, 2))
        return concat(date_col, hour)

    items_df = (
        _parse_forecast_replies(replies)
        .select("*", posexplode("items").alias("position", "item"))
        .filter(col("item.category").isin(*categories))
        .withColumns(
            {
                "category": col("item.category"),
                "value": col("item.fcstValue"),
                "base_hour_no": to_compact_hour("item.baseDate", "item.baseTime"),
                "hour_no": to_compact_hour("item.fcstDate", "item.fcstTime"),
            }
        )
        .drop("items", "item")
    )
    hour_columns = {
        name: clock.parse_compact_hour(col(name))
        for name in ("base_hour_no", "hour_no")
    }
    return compute_once(items_df, **hour_columns).dropna(subset=list(hour_columns))


def current_forecast(replies: DataFrame) -> ValidationResult:
    """Return one wide row per reply with the four-hour-ahead forecast from the latest issue before ``fetched_at``.

    Missing categories default to ``''``, so a stale reply yields nine empty strings.
    """
    base_hour = clock.last_issue_hour(
        clock.floor_div(clock.local_second(col("fetched_at")), 3600)
    )
    target_hour = base_hour + LOGGED_LEAD_HOURS
    formatters = (clock.format_compact_date, clock.format_full_hour)
    target_key = array(
        *(
            formatter(hour)
            for hour in (base_hour, target_hour)
            for formatter in formatters
        )
    )

    def matches_target_key(item: Column) -> Column:
        return array(
            item["baseDate"], item["baseTime"], item["fcstDate"], item["fcstTime"]
        ) == col("wanted")

    def get_category_value(category: str) -> Column:
        index = (array_position("last_first.category", category) - 1).cast("int")
        return coalesce(get("last_first.fcstValue", index), lit(""))

    forecast_df = (
        _parse_forecast_replies(replies)
        .withColumns(
            {"hour_no": target_hour, "datehour": clock.format_datehour(target_hour)}
        )
        .transform(compute_once, wanted=target_key)
        .withColumn("last_first", reverse(F.filter("items", matches_target_key)))
        .withColumns(
            {
                category.lower(): get_category_value(category)
                for category in FORECAST_CATEGORIES
            }
        )
        .drop("items", "wanted", "last_first")
    )
    return ValidationResult.by(
        forecast_df, {"unreadable payload": isnull("item_count")}, _REPLY_ORIGIN_COLUMNS
    )


def _with_items(replies: DataFrame, items: Column) -> DataFrame:
    return (
        compute_once(replies, items=items)
        .drop("payload")
        .withColumn("item_count", array_size("items"))
    )


def _parse_air_replies(replies: DataFrame) -> DataFrame:
    parsed_df = replies.withColumn(
        "payload", parse_json(col("payload"), _AIR_PAYLOAD_SCHEMA)
    )
    return _with_items(
        parsed_df.withColumn("station", col("payload.parm.stationName")),
        col("payload.list"),
    )


def _parse_forecast_replies(replies: DataFrame) -> DataFrame:
    return _with_items(
        replies,
        parse_json(col("payload"), _FORECAST_PAYLOAD_SCHEMA)["response"]["body"][
            "items"
        ]["item"],
    )


def _validate_air_readings(
    items_df: DataFrame, origin_columns: Sequence[str]
) -> ValidationResult:
    with_hour_df = compute_once(
        items_df.drop("items"), hour_no=clock.parse_hour_ending(col("item.dataTime"))
    )
    value_columns = {
        name: col(f"item.{json_field}") for json_field, name in AIR_FIELDS.items()
    }
    readings_df = with_hour_df.withColumns(
        {"datehour": clock.format_datehour(col("hour_no")), **value_columns}
    )
    return _validate_items(readings_df.drop("item"), "hour_no", origin_columns)


def _validate_items(
    items_df: DataFrame, time_col: str, origin_columns: Sequence[str]
) -> ValidationResult:
    reject_rules = {
        "unreadable payload": isnull("item_count"),
        "no items": col("item_count") == 0,
        "unreadable time": isnull(time_col),
    }
    return ValidationResult.by(items_df, reject_rules, origin_columns)

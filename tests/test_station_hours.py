"""Test how the time series are combined into the station-hour table. All readings are synthetic."""

from daylume.analysis.hourly import station_hours
from daylume.archive import Archive
from tests.support import assert_same_rows, table

AIR_SCHEMA = "hour_no bigint, pm10 double, pm25 double, o3 double"
SERIES_SCHEMAS = {
    "confirmed_air": AIR_SCHEMA,
    "provisional_air": AIR_SCHEMA,
    "weather_minutes": "minute_no bigint, temperature double, humidity double, wind_speed double",
    "uv_energy": "hour_no bigint, uva double, uvb double",
    "uv_index": "minute_no bigint, uvi double",
    "sky": "hour_no bigint, sky int",
}


def build_station_hours(spark, **rows):
    series_dfs = {
        name: table(spark, rows.get(name, []), f"station_code bigint, {schema}")
        for name, schema in SERIES_SCHEMAS.items()
    }
    return station_hours(**series_dfs)


def find_plan_ancestors(plan: str, leaf: str) -> list[str]:
    """Return the query plan lines from the root down to the first node containing ``leaf``."""
    path = {}
    for line in plan[: plan.index(leaf)].splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = {level: node for level, node in path.items() if level < depth} | {
            depth: line
        }
    return list(path.values())


def test_confirmed_air_is_shuffled_once_and_nothing_is_broadcast(
    spark, archive, capsys
):
    Archive(spark, archive).station_hours().explain()
    plan = capsys.readouterr().out
    assert (
        sum(
            "Exchange" in node
            for node in find_plan_ancestors(plan, "FileScan parquet [issued_at")
        )
        == 1
    )
    assert "Broadcast" not in plan


def test_nulls_and_duplicates_do_not_drop_or_duplicate_hours(spark):
    hours_df = build_station_hours(
        spark,
        confirmed_air=[
            (1, 11, 30.0, None, None),
            (1, 11, 20.0, None, None),
            (1, 12, None, None, None),
            (1, 13, None, None, None),
            (2, 0, 5.0, None, None),
            (None, 11, 99.0, None, None),
        ],
        provisional_air=[
            (station, hour, 70.0, 7.0, None)
            for station in (1, 1, None)
            for hour in (11, 12, 13, 14)
        ],
        weather_minutes=[
            (1, 600, 1.0, None, None),
            (1, 659, 3.0, None, None),
            (1, 900, None, None, None),
        ],
        sky=[(1, 11, 2), (1, 11, 4), (3, 10, 1), (None, 10, 3)],
    )
    assert_same_rows(
        hours_df.select(
            "station_code",
            "hour_no",
            "pm10",
            "pm25",
            "air_source",
            "temperature",
            "weather_rows",
            "sky",
        ),
        [
            (1, 10, 30.0, None, "final", 2.0, 2, None),
            (1, 11, None, None, "final", None, 0, 4),
            (1, 13, 70.0, 7.0, "realtime", None, 0, None),
            (2, -1, 5.0, None, "final", None, 0, None),
            (3, 10, None, None, None, None, 0, 1),
        ],
    )


def test_empty_inputs_return_no_rows(spark):
    assert build_station_hours(spark).isEmpty()

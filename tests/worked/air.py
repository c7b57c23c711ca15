"""Air quality test data spanning a year boundary, for a few stations on the equator."""

import json
import math

from tests.support import air_payload, at
from tests.worked import Example, confirmed_air_row

KM_PER_DEGREE = 6371 * math.pi / 180
FETCHED_AT = at("2019-01-01")
EXPORT_CSV = '망,a,b,c,d,e,f,g,h,i,j,k\nx,"n, e",7,name,2020022824,,,,,5,no,road\n합계'


def located(
    reply_id: int, address: str, lon: float | None, address_field: str = "road_address"
) -> tuple:
    documents = [] if lon is None else [{address_field: {"x": str(lon), "y": "0"}}]
    return reply_id, address, FETCHED_AT, json.dumps({"documents": documents})


def reply_row(
    reply_id: int, term: str, fetch_time: str, *readings: tuple[str, str]
) -> tuple:
    return (
        reply_id,
        "air",
        term,
        1,
        at(f"2019-01-01 {fetch_time}"),
        air_payload(*readings),
    )


TABLES = {
    "stations": [
        (1, "a", "north", " p  q r 1"),
        (2, "a", "south", "p q s"),
        (3, "b", "north", "c"),
        (4, "c", None, "d"),
    ],
    "geocode_replies": [
        located(1, " p  q r 1", 0),
        located(2, "p q s", 50),
        located(3, "p q s", 1),
        located(4, "c", -2, "address"),
        located(5, "d", None),
    ],
    "grid_codes": [
        (1, "top", None, "10", "p", None, None),
        (2, "mdl", "10", "11", "q", None, None),
        (3, "leaf", "11", "12", "r", "1", "1"),
        (4, "leaf", "11", "13", "r", "60", "127"),
        (5, "leaf", "11", "14", "s", "", "5"),
    ],
    "air_hourly": [
        # Station 1: PM10 of 20 from 07:00 to 23:00, then four polluted hours, a two-hour gap and a four-hour gap.
        *(confirmed_air_row(2018123100 + hour, 20, o3=0.01) for hour in range(7, 24)),
        confirmed_air_row(2018123124, 500, 500, issued="2019-01-01"),
        confirmed_air_row(2018123124, 110, -999, 0.09, issued="2019-06-01"),
        *(
            confirmed_air_row(2019010100 + hour, pm10)
            for hour, pm10 in ((1, 200), (2, 200), (3, 90), (6, 30), (11, 80))
        ),
        confirmed_air_row(2019010101, 100, station=2, location="south"),
        confirmed_air_row(2019010101, 50, station=3, location=None),
        confirmed_air_row(2019010125, 1, station=4),
    ],
    "export_files": [("air/a", "air", None, FETCHED_AT, EXPORT_CSV.encode())],
    "api_replies": [
        reply_row(
            1, "daily", "02:00", ("2018-12-31 24:00", "100"), ("2019-01-01 01:00", "9")
        ),
        reply_row(
            2, "hourly", "03:00", ("2019-01-01 01:00", "200"), ("2019-01-01 02:00", "-")
        ),
        reply_row(3, "hourly", "04:00", ("2019-01-01 04:00", "31")),
        reply_row(4, "hourly", "04:01", ("2019-01-01 04:00", "31")),
        reply_row(5, "hourly", "05:31", ("2019-01-01 05:00", "80")),
        reply_row(6, "hourly", "07:02", ("2019-01-01 07:00", "81")),
    ],
}

EXAMPLES = {
    "air_final_load": Example(
        [
            ("north name", "2019-01-01 00", 500.0, 500.0),
            ("north name", "2019-01-01 00", 110.0, -999.0),
        ],
        "location datetime pm10 pm25",
        "pm25 is not null or station_code = 4",
    ),
    "air_final_files_load": Example(
        [("n, e name", 7, "2020-02-29 00", None, None, None, None, 5, None, "road")]
    ),
    "air_grades": Example(
        [(1, 2018123124, 0, 0, 4, 4), (1, 2018123124, 3, 1, 3, None)],
        where="datetime = 2018123124",
    ),
    "air_hourly_series": Example(
        [(0.09, 110, None)], "o3 pm10 pm25", "datehour = '2019-01-01 00'"
    ),
    "air_daily_summary": Example(
        [
            ("2018-12-31", 18, 0, 25.0, 110.0, 1),
            ("2019-01-01", 5, 0, None, 200.0, None),
        ],
        "date pm10_hours pm25_hours pm10_mean pm10_max pm10_level",
        "station_code = 1",
    ),
    "air_rolling_means": Example(
        [
            (1, "2018-12-31 11", None, None, None),
            (1, "2018-12-31 12", None, None, 0.01),
            (1, "2018-12-31 23", None, None, 0.01),
            (1, "2019-01-01 00", 25.0, None, 0.02),
            (1, "2019-01-01 03", 940 / 21, None, None),
            (1, "2019-01-01 11", (12 * 20 + 710) / 18, None, None),
        ],
        where="right(datehour, 2) in ('11', '12', '23', '00', '03')",
    ),
    "air_pollution_episodes": Example(
        [(1, "2019-01-01 00", "2019-01-01 03", 4, 150, 200, "2019-01-01 01")]
    ),
    "air_location_rollup": Example(
        [
            ("location", "north", "*", 1, 23, 1050 / 23, 18, 1, 2, 2),
            ("location", "south", "*", 1, 1, 100.0, 0, 0, 1, 0),
            ("location", "", "*", 1, 1, 50.0, 0, 1, 0, 0),
            ("month", "north", "2018-12", 1, 17, 20.0, 17, 0, 0, 0),
            ("all", "*", "*", 3, 25, 48.0, 18, 2, 3, 2),
        ],
        where="year_month != '2019-01'",
    ),
    "air_gap_fill": Example(
        [(1, "2019-01-01 04", 70.0, True), (1, "2019-01-01 05", 50.0, True)],
        where="filled",
    ),
    "air_realtime_backfill": Example(
        [
            (0, "가나동", "2019-01-01 00", "100", "-"),
            (1, "가나동", "2019-01-01 01", "9", "-"),
        ],
        "position station datehour pm10 pm25",
        "reply_id = 1",
    ),
    "air_realtime_logger": Example(
        [(2, "-"), (3, "31"), (4, "31"), (5, "80"), (6, "81")], "reply_id pm10"
    ),
    "air_sql_table_publish": Example(
        [(pm10,) for pm10 in ("100", "9", "-", "31", "31", "80", "81")], "pm10"
    ),
    "stream_air_retry_filter": Example(
        [(pm10,) for pm10 in ("-", "31", "80", "81")], "pm10"
    ),
    "stream_air_dedup": Example(
        [(pm10,) for pm10 in ("100", "9", "200", "-", "31", "80", "81")], "pm10"
    ),
    "stream_air_grade_changes": Example(
        [(1, "2019-01-01 04", 31.0, None, 2), (1, "2019-01-01 07", 81.0, 2, 3)]
    ),
    "stream_feed_outages": Example(
        [("air", 1, at("2019-01-01 05:31"), at("2019-01-01 07:02"), 91 * 60)]
    ),
    "air_best_known_merge": Example(
        [("2019-01-01 00", "final", 110.0), ("2019-01-01 04", "realtime", 31.0)],
        "datehour source pm10",
        "right(datehour, 2) in ('00', '04')",
    ),
    "air_realtime_vs_final": Example([(1, "pm10", 2, 1, -5, 5, 10)]),
    "station_geocode": Example(
        [(1, 0.0, "road"), (2, 1.0, "road"), (3, -2.0, "lot"), (4, 0.0, "not_found")],
        "station_code lon source",
    ),
    "forecast_grid_lookup": Example(
        [(1, 60, 127, True), *((station, 63, 111, False) for station in (2, 3, 4))]
    ),
    "nearest_stations": Example(
        [(2, 1, 1, KM_PER_DEGREE), (2, 2, 3, 3 * KM_PER_DEGREE)],
        where="station_code in (2, 4)",
    ),
    # The neighbours are one and two degrees away, so their inverse-square distance weights are 4:1.
    "air_neighbour_estimate": Example(
        [(1, "2019-01-01 01", 200, 2, 90, 200 / 90)],
        where="station_code = 1 and neighbours > 0",
    ),
    "station_group_latest": Example(
        [
            ("name", 1, "81"),
            ("name", 2, None),
            ("group", 1, "81"),
            ("group", 3, None),
            ("all", 4, None),
        ],
        "selector station_code pm10",
        "selector != 'all' or station_code = 4",
    ),
}

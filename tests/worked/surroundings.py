"""Weather, UV sensor, forecast and almanac page test data for one spring day."""

import datetime

from daylume.sources.weather_csv import WEATHER_COLUMNS
from tests.support import at, forecast_payload, position_html, riseset_html, uvi_payload
from tests.worked import Example, confirmed_air_row, weather

DAY, LANDED = "2018-03-01", at("2018-04-01 00:30")
EXPORT_CSV = f"{','.join(WEATHER_COLUMNS)}\n1,{DAY} 12:00,3{',' * 8}\n1,2"


def page_row(
    page_id: int,
    kind: str,
    html: str | None,
    time_of_day: str | None = None,
    day: int = 1,
) -> tuple:
    return page_id, kind, 1, datetime.date(2018, 3, day), time_of_day, LANDED, html


def forecast(reply_id: int, fetch_time: str, base_time: str, **values) -> tuple:
    items = (
        (f"20180301 {base_time}", "20180301 1200", category, value)
        for category, value in values.items()
    )
    return (
        reply_id,
        "forecast",
        "hourly",
        1,
        at(f"{DAY} {fetch_time}"),
        forecast_payload(*items),
    )


def uv_index(
    reply_id: int, fetch_time: str, *slots: tuple[str, str], station: int = 1
) -> tuple:
    payload = uvi_payload(*((f"20180301{slot}", value) for slot, value in slots))
    return reply_id, "uvi", "10min", station, at(f"{DAY} {fetch_time}"), payload


TABLES = {
    "weather_minutes": [
        weather(f"{DAY} 12:00", "10", "40", ("22.5", "2"), ("0", "1.0", "3600")),
        weather(f"{DAY} 12:00", " 12 ", "101"),
        weather(f"{DAY} 12:02", "-99.9", "NaN", ("360", "1"), ("2", "1.06", "12.7")),
        weather(f"{DAY} 12:13", "12", "60", ("90", "0.4"), (None, "1.5", "7200")),
        weather(f"{DAY} 12:14", "6", None, ("0", "0.5"), (None, "1.4", None)),
        weather("2018-02-30 24:x", "1"),
    ],
    "air_hourly": [confirmed_air_row(2018030113, 81)],
    "clear_days": [(datetime.date(2018, 3, 1),)] * 2,
    "export_files": [
        (
            "uv/1/2018/1_UVA_a.txt",
            "uv",
            1,
            LANDED,
            b"hour\n2018030112, 2, 9\n2018030212, 1, 8\n2018030200, 0, 0\n",
        ),
        (
            "uv/1/2018/1_UVB_a.txt",
            "uv",
            1,
            LANDED,
            b"2018030112, 4, 7\n2018030212, 1, 6\n2018030300, -999, 0\nend",
        ),
        (
            "sky/1",
            "sky",
            1,
            LANDED,
            b"Start : 20180301 \n1,1200,1\n2,1200,4\n,,\n3,1200,2\n",
        ),
        ("weather/1", "weather", 1, LANDED, EXPORT_CSV.encode("euc-kr")),
        ("weather/2", "weather", 1, LANDED, None),
    ],
    "api_replies": [
        forecast(1, "05:30", "0500", T3H=8, SKY=1),
        forecast(2, "08:30", "0800", T3H=20, SKY=3, POP=60, REH=50),
        forecast(3, "08:40", "0800", T3H=15, SKY=4, LGT=1),
        uv_index(4, "12:09:59", ("1150", "1"), ("1200", "2")),
        uv_index(5, "12:25:00", ("1150", "-"), ("1200", "3"), ("1210", "-999")),
        uv_index(6, "15:00:00", ("1500", "4")),
        uv_index(7, "01:59:00", station=2),
    ],
    "sun_pages": [
        page_row(1, "riseset", riseset_html("07시 00분")),
        page_row(2, "riseset", riseset_html("07시 05분")),
        page_row(3, "riseset", riseset_html("7시 09분")),
        page_row(4, "riseset", None, day=2),
        page_row(
            5,
            "hourly",
            position_html(
                ("05", "90 30 0", "-12 30 0", "1 0 36", "2 0 0"), ("06", "spoilt")
            ),
        ),
        page_row(
            6,
            "minutely",
            position_html(("180 0 0", "45 15 0", "1 0 0", "2 0 0")),
            "12:00",
        ),
        page_row(7, "minutely", "error", "12:02"),
    ],
}

EXAMPLES = {
    "weather_csv_load": Example(
        [(f"{DAY} 12:00", "3", None)], "datetime temperature humidity"
    ),
    "uv_yearly_load": Example(
        [
            ("1", "2018-03-01 12", 2.0, 9.0, 4.0, 7.0),
            ("1", "2018-03-02 12", 1.0, 8.0, 1.0, 6.0),
            ("1", "2018-03-02 23", 0.0, 0.0, None, None),
            ("1", "2018-03-03 23", None, None, -999.0, 0.0),
        ]
    ),
    "sky_cover_load": Example(
        [("sky/1", 1, "2018-03-01 12", 1), ("sky/1", 1, "2018-03-02 12", 4)]
    ),
    "uv_by_sky_cover": Example(
        [(0, 12, 1, 1, 2.0, 4.0, 1.0, 1.0), (0, 12, 4, 1, 1.0, 1.0, 0.5, 0.25)]
    ),
    "log_compaction": Example(
        [("10",), (" 12 ",)], "temperature", f"datetime = '{DAY} 12:00'"
    ),
    "date_time_parts": Example(
        [
            (
                "2018-02-30",
                "24:x",
                2018,
                2,
                30,
                24,
                None,
                "02",
                "2018-02",
                "2018-02-30 24",
                3,
            )
        ],
        "date time year month day hour minute month_text year_month datehour season",
        "month = 2",
    ),
    "safe_number_casts": Example(
        [("1", -99.9, None, None, -99, 1)],
        "station_text temperature humidity solar_rad_time whole_degrees non_numbers",
        f"datetime = '{DAY} 12:02'",
    ),
    "calendar_flags": Example([(1, DAY, 5, 0, 1)]),
    "weather_minute_series": Example(
        [(f"{DAY} 12:00", 12.0, 40.0), (f"{DAY} 12:02", None, None)],
        "minute temperature humidity",
        f"minute < '{DAY} 12:10'",
    ),
    "weather_time_buckets": Example(
        [
            (1, 10, f"{DAY} 12:00", 2, 12.0, 40.0, 2.0),
            (1, 10, f"{DAY} 12:10", 2, 9.0, 60.0, 0.5),
            (1, 30, f"{DAY} 12:00", 4, 10.0, 50.0, 2.0),
        ]
    ),
    "weather_minute_gaps": Example(
        [
            (1, f"{DAY} 00:00", f"{DAY} 11:59", 720),
            (1, f"{DAY} 12:01", f"{DAY} 12:01", 1),
            (1, f"{DAY} 12:03", f"{DAY} 12:12", 10),
            (1, f"{DAY} 12:15", f"{DAY} 23:59", 705),
        ]
    ),
    "solar_irradiance_from_totals": Example(
        [
            (1, f"{DAY} 12:02", 2, 500.0),
            (1, f"{DAY} 12:13", 11, None),
            (1, f"{DAY} 12:14", 1, None),
        ]
    ),
    "weather_daily_summary": Example(
        [(1, DAY, 4, 6, 10, 12, f"{DAY} 12:00", 50, 2, 2, 1.4, 2)]
    ),
    "pollution_wind_rose": Example(
        [
            (1, "N", 2, 0.5, 81.0, 2),
            (1, "NE", 1, 0.25, 81.0, 1),
            (1, "calm", 1, 0.25, 81.0, 1),
        ]
    ),
    "forecast_logger": Example(
        [
            (1, f"{DAY} 09", "", "", ""),
            (2, f"{DAY} 12", "60", "3", "20"),
            (3, f"{DAY} 12", "", "4", "15"),
        ],
        "reply_id datehour pop sky t3h",
    ),
    "forecast_history": Example(
        [
            (f"{DAY} 05", f"{DAY} 12", 7, None, 1.0, 8.0, None),
            (f"{DAY} 08", f"{DAY} 12", 4, 60.0, 4.0, 15.0, 7.0),
        ],
        "base_datehour datehour lead_hours pop sky t3h t3h_change",
    ),
    "forecast_verification": Example(
        [
            ("temperature", 0, 7, 1, -4.0, 4.0, 4.0),
            ("temperature", 0, 4, 1, 3.0, 3.0, 3.0),
            ("humidity", 0, 4, 1, 10.0, 10.0, 10.0),
        ]
    ),
    "uvi_daily_load": Example(
        [(5, 2, 1, DAY, "12:10", "013", "-999")], where="position = 2"
    ),
    "uvi_slot_logger": Example(
        [(4, 1, 1, DAY, "12:00", "013", "2"), (6, 0, 1, DAY, "15:00", "013", "4")]
    ),
    # The four slots have reporting delays of 1199, 599, 900 and 0 seconds.
    "uvi_report_delay": Example([(1, 4, 2, 0, 1199, 749.5)]),
    "stream_uvi_upsert": Example(
        [
            (1, f"{DAY} 11:50", 1.0, 4),
            (1, f"{DAY} 12:00", 3.0, 5),
            (1, f"{DAY} 15:00", 4.0, 6),
        ]
    ),
    "stream_uvi_with_forecast": Example(
        [
            (4, 1, 1, f"{DAY} 12:00", "2", 3, f"{DAY} 12", "4", ""),
            (6, 0, 1, f"{DAY} 15:00", "4", None, None, None, None),
        ]
    ),
    "last_logged_hour": Example(
        [("uvi", 1, f"{DAY} 15", f"{DAY} 15", 0), ("uvi", 2, None, f"{DAY} 15", None)],
        where="feed = 'uvi'",
    ),
    "local_time_keys": Example(
        [
            (
                7,
                "2018-02-28 16:59",
                f"{DAY} 01:59",
                "01:50",
                "01:30",
                "20180228",
                "2300",
                f"{DAY} 02:30",
            )
        ],
        "reply_id utc_minute local_minute slot_10min slot_30min base_date base_time next_request_minute",
        "reply_id = 7",
    ),
    "sun_riseset_load": Example(
        [(1, 1, DAY, "07:00", "12:30", "18:05"), (2, 1, DAY, "07:05", "12:30", "18:05")]
    ),
    "sun_riseset_csv_dataset": Example([(1, DAY, "07:05", "12:30", "18:05")]),
    "sun_angle_hourly_load": Example(
        [(5, 1, f"{DAY} 05", 90.5, -11.5, 101.5, 1.01, 2, -12.5)]
    ),
    "sun_angle_minutely_load": Example(
        [(6, 1, f"{DAY} 12:00", 180, 45.25, 44.75, 1, 2, 45.25)]
    ),
    "sun_page_backlog": Example(
        [(1, "2018-02-28", 0), (1, "2018-03-02", 1)],
        where="date between '2018-02-28' and '2018-03-02'",
    ),
    "sun_minute_backlog": Example([(1, f"{DAY} 12:01", 0), (1, f"{DAY} 12:02", 1)]),
    # The files and pages were ingested on 1 April local time, which was still March in UTC.
    "ingest_audit": Example(
        [
            ("weather_csv_load", "2018-04", 2, 1, 1, 1),
            ("uv_yearly_load", "2018-04", 2, 0, 0, 6),
            ("sky_cover_load", "2018-04", 1, 0, 0, 2),
            ("uvi_daily_load", "2018-03", 4, 0, 1, 6),
            ("forecast_logger", "2018-03", 3, 0, 0, 3),
            ("sun_riseset_load", "2018-04", 4, 1, 2, 2),
            ("sun_angle_hourly_load", "2018-04", 1, 0, 0, 1),
            ("sun_angle_minutely_load", "2018-04", 2, 0, 1, 1),
        ]
    ),
    "station_hour_table": Example(
        [
            (
                1,
                f"{DAY} 11",
                None,
                None,
                None,
                None,
                None,
                None,
                None,
                0,
                None,
                None,
                1.0,
                None,
            ),
            (
                1,
                f"{DAY} 12",
                81.0,
                None,
                None,
                "final",
                10.0,
                50.0,
                0.975,
                4,
                2.0,
                4.0,
                3.0,
                1,
            ),
        ],
        where=f"datehour <= '{DAY} 13' or datehour > '2018-03-03'",
    ),
    "environment_correlations": Example(
        [
            (0, 12, a, b, 2, None)
            for a, b in (("sky", "sum_uva"), ("sky", "sum_uvb"), ("sum_uva", "sum_uvb"))
        ],
        where="pairs > 1",
    ),
}

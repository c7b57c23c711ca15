"""Light measurement test data for one station around noon on a summer day."""

import datetime

from tests.support import at, measurement_text, position_html, riseset_html, uvi_payload
from tests.worked import confirmed_air_row, weather

DAY = "2018-06-01"
EARLY = at("2018-06-02")
LATE = at("2018-06-03")
NOON = "2018-11-20 1200"


def points(level: float) -> list[tuple]:
    """Build a spectrum with a 5 nm UVB interval at ``level`` and visible intervals of 100, 200 and 200 W/m².

    The UV index is 200 times ``level``. The negative point separates the UVB and visible ranges, and the final
    interval is always excluded from integration.
    """
    return [
        (290, level),
        (295, level),
        (300, -1),
        (450, 2),
        (500, 2),
        (600, 2),
        (700, 2),
        (705, 9),
    ]


def file(
    name: str, time_of_day: str, level: float, landed_at=EARLY, **results
) -> tuple:
    return (
        f"day/{name}",
        1,
        landed_at,
        measurement_text(f"{DAY} {time_of_day}", points(level), **results),
    )


def page_row(
    page_id: int, kind: str, html: str, time_of_day: str | None = None
) -> tuple:
    return page_id, kind, 1, datetime.date.fromisoformat(DAY), time_of_day, EARLY, html


def sun_angles(altitude: str) -> tuple[str, ...]:
    return "180 0 0", altitude, "4 0 0", "22 0 0"


CRI_RESULTS = {f"CRI/CRI0{index}": 90 + index for index in range(1, 9)}
PORTABLE_FILE_TEXT = f"Date: {DAY} 12:04:00\n>>>>>Begin Processed Spectral Data<<<<<\n400 5\n500 1 x\n\n400.0 1\n600 1\n>>>>>End"
MANUAL_MEASUREMENT_TEXT = measurement_text(
    f"{DAY} 12:05:00", points(0.2), CCT=5000, Photometric=20, UVA=7
).replace("Data\n", "Mode=manual\nData\n")

TABLES = {
    "spectro_files": [
        file("a", "12:00:10", 0.1, LATE, CCT=4000, Photometric=10),
        file("b", "12:00:50", 0.4, CCT=9000, Photometric=99, **CRI_RESULTS),
        ("day/c", 1, EARLY, MANUAL_MEASUREMENT_TEXT),
        file("d", "12:30:00", 0.25, CCT=6000, Photometric=30),
        file("e", "13:05:00", 0.1, CCT="n/a", **{"CRI/CRI01": 80}),
        ("day/portable", 1, EARLY, PORTABLE_FILE_TEXT),
    ],
    "action_curves": [
        ("vitd", 290, 1),
        ("vitd", 300, 0),
        ("actinic_uv", 280, 0.4),
        ("actinic_uv", 300, 0),
    ],
    "clear_days": [(datetime.date.fromisoformat(DAY),)] * 2,
    "sun_pages": [
        page_row(1, "riseset", riseset_html("12시 02분", "12시 30분", "13시 01분")),
        page_row(2, "hourly", position_html(("12", *sun_angles("10 0 0")))),
        page_row(
            3,
            "hourly",
            position_html(("12", *sun_angles("60 0 0")), ("13", *sun_angles("54 0 0"))),
        ),
        page_row(4, "minutely", position_html(sun_angles("59 45 0")), "12:05"),
    ],
    "weather_minutes": [
        weather(f"{DAY} 11:50", "20", "50"),
        weather(f"{DAY} 12:04", "21", "55"),
        weather(f"{DAY} 12:05", None, "60"),
        weather(f"{DAY} 12:19", "22", "45"),
        weather(f"{DAY} 12:30", "30", "30", station=2),
        weather(f"{DAY} 12:55", "23", "40"),
        weather(f"{DAY} 13:06", "24", "35"),
    ],
    "air_hourly": [
        confirmed_air_row(2018060112, 999, 999),
        confirmed_air_row(2018060113, 40, 20),
    ],
    "export_files": [
        (
            "sky/1",
            "sky",
            1,
            EARLY,
            b"Start : 20180601 \n1,1200,3\n1,1200,2\n1,1300,-1\n",
        ),
        (
            "uv/1/2018/1_UVB_a.txt",
            "uv",
            1,
            EARLY,
            b"2018060112, 6.6, 1\n2018060113, 0, 0\n2018060114, 1, 1\n",
        ),
    ],
    "api_replies": [
        (
            1,
            "uvi",
            "daily",
            1,
            EARLY,
            uvi_payload(("201806011200", "33"), ("201806011230", "46")),
        )
    ],
    "minute_cells": [
        (1, "2018-06-01 1200", "results", "CCT", "1", at("2030-01-01")),
        (1, "2018-06-01 1200", "results", "Note", "old", EARLY),
        (1, "2018-06-01 1200", "results", "Note", "new", LATE),
        (1, NOON, "uv", "uvi", "7", EARLY),
        *((1, NOON, "sp_ird", wl, "9", EARLY) for wl in ("290", "400")),
        *(
            (1, NOON, "sp_ird", wl, ird, LATE)
            for wl, ird in {"290": "5", "290.0": "1", "295": "1"}.items()
        ),
        (1, NOON, "sp_ird", "1e3", "-2", LATE),
    ],
}

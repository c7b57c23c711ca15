"""Edge-case rows for a small test archive. All files, responses, pages and addresses are synthetic; many are malformed."""

import datetime
import json
import math
from daylume.sources.weather_csv import WEATHER_COLUMNS
from tests.support import (
    air_payload,
    at,
    forecast_payload,
    position_html,
    riseset_html,
    uvi_payload,
)

DAY = datetime.date(2018, 11, 20)
NOON = at("2018-11-20 12:00")
LATER = at("2018-12-25 00:00")


def make_daylight_spectrum(level: float) -> list[tuple[float, float]]:
    return [
        (wl + 0.5, level * (1 + math.sin(wl / 40) / 2)) for wl in range(198, 800, 10)
    ]


def minute_cells() -> list[tuple]:
    sizes = {
        (1, "2018-11-20 1200"): 2001,
        (2, "2018-11-20 1200"): 2000,
        (1, "2018-11-20 2400"): 2001,
    }
    spectra = [
        (*key, "sp_ird", f"{wl}.0", "1", NOON)
        for key, size in sizes.items()
        for wl in range(size)
    ]
    return [
        *spectra,
        (1, "2018-11-20 1200", "sp_ird", "550.0", "newer", at("2030-01-01")),
        (2, "2018-11-20 1200", "sp_ird", "7.0", " 2 ", LATER),
        (1, "2018-11-20 1200", "results", "Gone", "x", NOON),
        (1, "", "uv", "", "", NOON),
        (1, "../junk", "uv", "uvi", "1e999", NOON),
    ]


def weather_minutes() -> list[tuple]:
    def row(
        station,
        minute,
        temperature="1",
        direction="10",
        speed="2",
        radiation="1",
        sunshine="60",
    ):
        return (
            station,
            minute,
            temperature,
            "0",
            direction,
            speed,
            "1000",
            None,
            "50",
            radiation,
            sunshine,
        )

    times = (
        "2018-02-30 00:00",
        "2018-11-20 24:00",
        "2018.11.20 12:00",
        "2018-11-20  12:00",
        "2018-13-01",
        "x",
        None,
    )
    texts = (
        " 1.5 ",
        "NaN",
        "1,2",
        "1.5d",
        "0x1p3",
        "",
        "-99.9",
        "-0.9",
        "1e400",
        "3e9",
        ".5",
        "1_0",
        "-",
        "+2.",
        None,
    )
    return [
        *(row(1, time) for time in (*times, "")),
        *(
            row(2, f"2018-03-11 02:{minute:02}", text, sunshine=text)
            for minute, text in enumerate(texts)
        ),
        *(
            row(1, f"2018-11-20 13:0{n}", "5", str(bearing))
            for n, bearing in enumerate((0, 22.5, 337.5, 360, 361))
        ),
        row(None, "2018-11-20 12:00"),
        row(1, "2018-11-20 00:00", radiation="0"),
        row(1, "2018-11-20 11:51", None, speed="0.4", radiation="0.5"),
        row(1, "2018-11-20 12:03", "4", radiation="0.75"),
        row(1, "2018-11-20 12:03", "61", radiation="0.8"),
        row(1, "2018-11-20 12:03", "4", radiation="0.75"),
        row(1, "2018-11-20 12:13", radiation="0.9"),
        row(1, "2018-11-20 12:14", radiation="0.7"),
        row(1, "2018-11-20 15:00", "3"),
        row(1, "2018-11-20 23:59", radiation=None, sunshine=None),
        row(1, "2018-11-21 00:00"),
    ]


def air_hourly() -> list[tuple]:
    def row(station, hour, pm10, issued=NOON, location="가 나"):
        return (
            "q4",
            issued,
            location,
            None,
            station,
            "다",
            hour,
            0.1,
            math.nan,
            0.03,
            -999.0,
            pm10,
            20.0,
            None,
        )

    pm10_series = [90, 100, 100, None, 81, 151, 80, 30, 31, 150] + [120] * 14
    return [
        *(row(1, 2018112001 + hour, pm10) for hour, pm10 in enumerate(pm10_series)),
        *(
            row(station, 2018112013, 10 * station, location=None)
            for station in (2, 3, 9)
        ),
        *(
            row(2, hour, 200)
            for hour in (
                2018123123,
                2018123124,
                2019010100,
                2019010101,
                2019010105,
                2019010110,
            )
        ),
        *(
            row(2, hour, math.inf)
            for hour in (
                2020022824,
                2019022901,
                2018112025,
                20181120,
                -2018112001,
                None,
            )
        ),
        row(1, 2018112015, None, issued=LATER, location=None),
        row(1, 2018112016, 500),
        row(1, 2018112016, math.nan),
        row(None, 2018112001, -1),
    ]


def export_files() -> list[tuple]:
    header = ",".join(WEATHER_COLUMNS)
    weather = f'{header}\r\n1,"2018-11-20 12:00",""," 1,5",결측,,,,,,\r\n\r\n1,2\r\n{"1," * 11}1\r\n{"," * 10}'
    air = '지역,망,코드,이름,일시,a,b,c,d,e,f,주소\n가,x,7,나,2018123124,1,,-999,점검,1e2,2,"길 1, ""옥상"""\n합계,1\n'
    air += ",x,7.0,나,2018010100,,,,,,,\n가,x,7,나,2018010125,,,,,,,\n"
    uv = b"time, sum, max\r\n2018112012, 1.5, 2, ok\r\n2018112013,\xff 2, -999\n 2018112014, 1, 1\n2018112099,1,NaN\n"
    sky = " Start : 20181101 \n20,1200,1\n 20, 1259, 2.9\n20,1300,1\n31,0,1\n20,2400,1\n20,-1,1\n120,0,1\n"
    sky += "20,0\n20,0,-1\nStart\n1,0,1\nStart : 20181201\r\n1,0,4,x\r\n, ,\r\n2,0,4"
    contents = {
        "weather/a": weather.encode("euc-kr"),
        "weather/utf8": weather.encode(),
        "weather/header": header.encode("euc-kr"),
        "weather/null": None,
        "air/a": ("\ufeff" + air).encode(),
        "air/first": (
            "\ufeff망," + "a," * 10 + "a\nx,가,8,나,2020022824,,,,,,,"
        ).encode(),
        "air/narrow": ("망," + "a," * 9 + "a\nx,가,8,나,2020022824,,,,,,").encode(),
        "air/empty": b"",
        "uv/1/2018/1_UVA_a": uv + b"2018112000, 0, 0\n2018112001, 1e999, 0",
        "uv/1/2018/1_UVA_again": uv,
        "uv/1/2018/1_UVB_a": uv + b"2018112012, 1.5, 2\n2018139900, 3, 3",
        "uv/001/2018/001_UVB_a": b"2018112012, 7, 7\n2018112012, 7, 7",
        "uv/1/2018/1_uva_lower": uv,
        "uv/bandless": uv,
        "uv/1/2018/1_UVB_null": None,
        "sky/a": sky.encode(),
        "sky/unopened": b"20,1200,4",
        "sky/closed": b"\nStart : 20181101\n20,1200,4",
    }
    return [
        (path, path.split("/")[0], 1, at("2018-12-01 00:30"), content)
        for path, content in contents.items()
    ]


def api_replies() -> list[tuple]:
    valid = air_payload(
        ("2018-11-20 11:00", "20"),
        ("2018-11-20 12:00", "90"),
        ("2018-11-20 12:30", "91"),
    )
    mixed = '{"parm": 5, "list": [7, null, {"dataTime": "2018-12-31 24:00", "pm10Value": 200, "coValue": " "}]}'
    slots = uvi_payload(
        ("201811201200", "1.5"),
        ("201811201200", "-"),
        ("201811202400", "1"),
        ("201811201150", None),
    )
    times = ("20181120 0800", "20181120 1200")
    forecast = [
        (*times, "SKY", 1),
        (*times, "SKY", 3),
        (*times, "POP", None),
        (*times, "sky", 4),
        (*times, "R06", 1),
    ]
    revisions = [
        ("20181120 0500", "20181120 1500", "T3H", 2.5),
        ("20181120 0800", "20181120 1500", "T3H", "4"),
    ]
    responses = [
        ("air", "hourly", 1, "2018-11-20 12:10", valid),
        (
            "air",
            "hourly",
            1,
            "2018-11-20 12:10",
            air_payload(("2018-11-20 12:00", "31"), ("2018-11-20 25:00", "1")),
        ),
        (
            "air",
            "hourly",
            1,
            "2018-11-20 13:40:00.900",
            air_payload(("2018-11-20 13:00", "-5"), ("", "1")),
        ),
        ("air", "hourly", 1, "2018-11-20 15:10:01", valid[:-1]),
        ("air", "hourly", 1, "2019-01-01 00:10", mixed),
        ("air", "daily", 2, "2018-11-21 00:00", valid),
        ("air", "month", 2, "2018-11-22 00:00", f" {valid}\n"),
        ("air", "daily", 8, "2018-11-21 00:00", valid),
        *(
            ("air", "hourly", 3, "2018-11-21 00:00", text)
            for text in (valid + "x", f"[{valid}]", "<a/>", "", None)
        ),
        ("air", "hourly", 3, "2018-11-21 00:00", air_payload()),
        ("uvi", "10min", 1, "2018-11-20 12:09:59.999", slots),
        (
            "uvi",
            "10min",
            1,
            "2018-11-20 12:10",
            uvi_payload(("201811201200", "1.7"), ("201811201230", "0")),
        ),
        ("uvi", "10min", 1, "2018-11-20 14:55", uvi_payload(("201811201450", "1"))),
        ("uvi", "10min", 1, "2018-11-20 15:00", uvi_payload(("201811201500", "-999"))),
        ("uvi", "daily", 2, "2018-11-20 12:00", slots),
        (
            "forecast",
            "hourly",
            1,
            "2018-11-20 08:30",
            forecast_payload(*forecast, *revisions),
        ),
        (
            "forecast",
            "hourly",
            1,
            "2018-11-20 10:59",
            forecast_payload((times[0], "20181120 1230", "SKY", 2)),
        ),
        (
            "forecast",
            "hourly",
            1,
            "2019-01-01 01:59",
            forecast_payload(("20181231 2300", "20190101 0300", "WSD", 1)),
        ),
        ("forecast", "hourly", 2, "2018-11-20 02:00", forecast_payload()),
        (
            "forecast",
            "hourly",
            2,
            "2018-11-20 08:30",
            '{"response": {"body": {"items": ""}}}',
        ),
        ("tides", "hourly", 1, "2018-11-20 08:30", "{}"),
    ]
    return [
        (index, *metadata, at(time), payload)
        for index, (*metadata, time, payload) in enumerate(responses)
    ]


def sun_pages() -> list[tuple]:
    def position(altitude: str) -> tuple[str, ...]:
        return "180 0 0", altitude, "15 4 1.5", "-19 30 0"

    hours = [
        ("12", "34 0 0"),
        ("12", "33 0 0"),
        ("13", "32 30 0"),
        ("00", "-0 30 0"),
        ("23", "-70 30 36"),
    ]
    malformed = [("24", "1 0 0"), ("7", "1 0 0"), ("08", "1 0 0?"), ("09", "1.5 0 0")]
    table = position_html(
        *((hour, *position(altitude)) for hour, altitude in hours + malformed),
        position("1 0 0"),
    )
    pages = [
        ("riseset", 1, DAY, None, NOON, riseset_html()),
        (
            "riseset",
            1,
            DAY,
            None,
            NOON,
            riseset_html(rise="12시 01분", sunset="12시 40분"),
        ),
        (
            "riseset",
            1,
            DAY,
            None,
            LATER,
            riseset_html(rise="--시 00분") + riseset_html(),
        ),
        ("riseset", 2, DAY, None, NOON, riseset_html(sunset="05시 00분")),
        ("riseset", 2, datetime.date(2021, 1, 1), None, NOON, riseset_html()),
        ("riseset", 3, DAY, None, NOON, riseset_html(sunset="24시 00분")),
        ("riseset", 3, DAY, None, NOON, None),
        ("hourly", 1, DAY, None, NOON, table),
        (
            "hourly",
            1,
            DAY + datetime.timedelta(1),
            None,
            NOON,
            position_html(("00", *position("-72 0 0"))),
        ),
        ("hourly", 2, DAY, None, NOON, "<p>busy</p>"),
        (
            "minutely",
            1,
            DAY,
            "12:01",
            NOON,
            position_html(position("35 0 0"), position("1 0 0")),
        ),
        ("minutely", 1, DAY, "12:01", NOON, position_html(position("36 0 0"))),
        (
            "minutely",
            1,
            DAY,
            "12:04",
            NOON,
            position_html(position("x"), position("1 0 0")),
        ),
        ("minutely", 1, DAY, "24:00", NOON, position_html(position("1 0 0"))),
        ("minutely", 1, DAY, None, NOON, position_html(position("1 0 0"))),
    ]
    return [(page_id, *page) for page_id, page in enumerate(pages)]


def geocode_payload(lat, lon, address_key: str = "road_address") -> str:
    return json.dumps(
        {
            "documents": [
                {"road_address": None, address_key: {"x": str(lon), "y": str(lat)}},
                {},
            ]
        }
    )

"""Small synthetic archives and the hand-computed expected output of each query."""

from typing import NamedTuple

from tests.support import at


class Example(NamedTuple):
    """Expected ``rows`` after filtering by ``where`` and selecting the space-separated ``columns`` (default: all)."""

    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


def weather(
    minute,
    temperature=None,
    humidity=None,
    wind=(None, None),
    totals=(None, None, None),
    station=1,
) -> tuple:
    """Build a weather archive row. ``wind`` is (direction, speed); ``totals`` is (rain, radiation, sunshine)."""
    rain, radiation, sunshine = totals
    return (
        station,
        minute,
        temperature,
        rain,
        *wind,
        None,
        None,
        humidity,
        radiation,
        sunshine,
    )


def confirmed_air_row(
    hour, pm10, pm25=None, o3=None, station=1, location="north", issued="2019-01-01"
) -> tuple:
    """Build a confirmed air quality workbook row."""
    return (
        "book",
        at(issued),
        location,
        None,
        station,
        "name",
        hour,
        None,
        None,
        o3,
        None,
        pm10,
        pm25,
        "address",
    )

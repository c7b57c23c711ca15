"""Categories for grouping readings: seasons, particulate levels and wind sectors."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, get, isnan, lit, pmod, when

from daylume.functions import timetext
from daylume.functions.clock import calendar_date

# Upper limits, in µg/m³, of the good, moderate and bad levels of the national air-quality scale.
PM10_LIMITS = (30, 80, 150)
PM25_LIMITS = (15, 35, 75)
PARTICULATE_LIMITS = {"pm10": PM10_LIMITS, "pm25": PM25_LIMITS}
BAD_PM10_THRESHOLD = PM10_LIMITS[1]

WIND_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
CALM_WIND_THRESHOLD = 0.5


def season(month: Column) -> Column:
    """Map a month to a season code: 0 for March-May, 1 for June-August, 2 for September-November, -1 above 12, else 3."""
    return (
        when(month > 12, -1)
        .when(month.between(3, 11), (month / 3).cast("int") - 1)
        .when(month <= 12, 3)
    )


def season_of_date(date: Column) -> Column:
    """Return the season code for a string that starts with ``yyyy-MM-``."""
    return season(timetext.month(date))


def season_of_day(day_no: Column) -> Column:
    """Return the season code for a day number."""
    return get(
        lit([3, 3, 0, 0, 0, 1, 1, 1, 2, 2, 2, 3]), F.month(calendar_date(day_no)) - 1
    )


def on_listed_day(date: Column, days: Collection[str]) -> Column:
    """Return 1 if ``date`` is in a short list of ``yyyy-MM-dd`` strings, such as clear days, else 0 (also for null)."""
    return when(date.isin(*days), 1).otherwise(0)


def particulate_grade(
    value: Column, limits: Sequence[float], very_bad: int = 0
) -> Column:
    """Bin a reading as 1, 2 or 3 by inclusive upper limit, or ``very_bad`` above the last; null for null and NaN.

    The default of 0 for the worst readings matches the encoding of existing tables.
    """
    good_max, moderate_max, bad_max = limits
    is_very_bad = (value > bad_max) & ~isnan(value)
    return (
        when(value <= good_max, 1)
        .when(value <= moderate_max, 2)
        .when(value <= bad_max, 3)
        .when(is_very_bad, very_bad)
    )


def particulate_level(value: Column, limits: Sequence[float]) -> Column:
    """Return the ordinal level from 1 (good) to 4 (very bad); null for negative values, which mark missing readings."""
    return when(value >= 0, particulate_grade(value, limits, very_bad=4))


def wind_sector(direction: Column, speed: Column) -> Column:
    """Return ``calm`` or the compass sector the wind comes from. Boundary values go to the next sector clockwise."""
    sector_width = 360 / len(WIND_SECTORS)
    index = pmod(
        floor((direction + sector_width / 2) / sector_width), len(WIND_SECTORS)
    ).cast("int")
    return when(speed < CALM_WIND_THRESHOLD, "calm").when(
        speed >= CALM_WIND_THRESHOLD, get(lit(list(WIND_SECTORS)), index)
    )

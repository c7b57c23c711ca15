"""Solar angles and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, lit, nanvl, radians, sin, sqrt, when

from daylume.functions.arrays import let
from daylume.functions.numbers import DECIMAL_CHARACTERS, is_finite
from daylume.functions.text import SPACES, matches, words

EARTH_RADIUS_KM = 6371.0

_SEXAGESIMAL = rf"{SPACES}(?:[-+]?+\d++[ \t\r\n]++){{2}}{DECIMAL_CHARACTERS}{SPACES}"


def dms_to_degrees(text: Column, signed: bool = False) -> Column:
    """Convert an angle in ``d m s`` format (two integers and a number) to decimal degrees.

    By default the parts are simply added, for compatibility with existing tables, so ``-12 30 0`` gives -11.5.
    With ``signed``, a leading minus applies to the whole angle, which gives the correct -12.5.
    """

    def to_degrees(parts: Column) -> Column:
        degrees, minutes, seconds = (
            parts[index].try_cast("double") for index in range(3)
        )
        angle = degrees + minutes / 60 + seconds / 3600
        if signed:
            angle = when(
                parts[0].startswith("-"), degrees - minutes / 60 - seconds / 3600
            ).otherwise(angle)
        return when(is_finite(seconds), angle)

    return when(matches(text, _SEXAGESIMAL), let(words(text), to_degrees))


def solar_zenith(altitude: Column) -> Column:
    """Convert solar altitude to the zenith angle, in degrees."""
    return 90 - altitude


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in km between two points; exactly 0 for equal coordinates."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(F.abs(haversine))), asin(lit(1.0)))

"""Per-minute weather station exports: EUC-KR encoded CSV files with a Korean header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    decode,
    equal_null,
    explode_outer,
    get,
    isnull,
    lit,
    when,
)

from daylume.functions.arrays import array_tail
from daylume.functions.delimited import csv_fields, csv_value
from daylume.functions.text import lines
from daylume.operators.evaluation import compute_once
from daylume.session import session_settings
from daylume.sources.screening import ValidationResult

# Maps each header field of a weather export, in file order, to its English column name.
WEATHER_COLUMNS = {
    "지점": "station_code",
    "시간": "datetime",
    "기온(°C)": "temperature",
    "누적강수량(mm)": "accum_precipitation",
    "풍향(deg)": "wind_dir",
    "풍속(m/s)": "wind_speed",
    "현지기압(hPa)": "local_air_pressure",
    "해면기압(hPa)": "sea_air_pressure",
    "습도(%)": "humidity",
    "일사(MJ/m^2)": "solar_radiation",
    "일조(Sec)": "solar_rad_time",
}
WEATHER_MEASURES = tuple(WEATHER_COLUMNS.values())[2:]
WEATHER_TEXT_SCHEMA = ", ".join(f"{name} string" for name in WEATHER_COLUMNS.values())

# Spark only decodes EUC-KR and tolerates malformed bytes with these settings. They are read when the expression is
# resolved, so they can be restored right afterwards.
_LENIENT_DECODING_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def parse_weather_exports(files: DataFrame) -> ValidationResult:
    """Parse lines into unvalidated string columns with English names, rejecting those with the wrong field count."""
    with session_settings(files.sparkSession, _LENIENT_DECODING_SETTINGS):
        decoded_df = compute_once(files, content=lines(decode("content", "EUC-KR")))
    has_header = equal_null(csv_fields(get("content", 0)), lit(list(WEATHER_COLUMNS)))
    data_lines = when(col("has_header"), array_remove(array_tail(col("content")), ""))
    lines_df = (
        compute_once(decoded_df, has_header=has_header)
        .withColumn("line", explode_outer(data_lines))
        .drop("content")
    )
    parsed_df = compute_once(lines_df, fields=csv_fields(col("line"))).withColumns(
        {
            name: csv_value(col("fields"), index)
            for index, name in enumerate(WEATHER_COLUMNS.values())
        }
    )
    rejection_rules = {
        "unexpected header": ~col("has_header"),
        "no lines": isnull("line"),
        "wrong number of fields": array_size("fields") != len(WEATHER_COLUMNS),
    }
    return ValidationResult.by(parsed_df, rejection_rules, ["file_path", "line"])

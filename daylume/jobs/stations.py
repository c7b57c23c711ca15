"""Jobs that process the station list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daylume.analysis.stations import GEOCODED_SCHEMA, geocode, has_coordinates
from daylume.sinks.tables import rejects_path, write_table
from daylume.sources.stations import read_stations
from daylume.sources.tables import read_with_raw_schema


def geocode_stations(
    spark: SparkSession, station_list: str, geocode_replies: str, output: str
) -> DataFrame:
    """Write every station with its coordinates, and record those that could not be geocoded in the rejects table."""
    geocoded_df = geocode(
        read_stations(spark, station_list),
        read_with_raw_schema(spark, geocode_replies, "geocode_replies"),
    )
    written_df = write_table(geocoded_df, output, GEOCODED_SCHEMA)
    unmatched_df = written_df.filter(~has_coordinates()).withColumn(
        "reason", col("source")
    )
    write_table(
        unmatched_df,
        rejects_path(output),
        "station_code bigint, address string, reason string",
    )
    return written_df

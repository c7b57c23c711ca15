"""Regional dust events: clusters of polluted station-days that are adjacent in time or space."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    struct,
)

from daylume.functions import clock
from daylume.functions.grades import BAD_PM10_THRESHOLD
from daylume.operators.components import connected_components
from daylume.operators.proximity import build_proximity_edges
from daylume.operators.skew import salted_join
from daylume.operators.timeline import find_consecutive_runs, explode_tick_range
from daylume.workspace import materialize


def cluster_dust_events(
    daily_df: DataFrame,
    locations_df: DataFrame,
    threshold: float = BAD_PM10_THRESHOLD,
    max_km: float = 20,
) -> DataFrame:
    """Assign each polluted station-day to an event, identified by its earliest day and that day's lowest station code.

    Station-days are connected if they are consecutive days at one station, or the same day at stations within
    ``max_km``. Consecutive days are first collapsed into one node per run, so the graph needs only cross-station
    edges. A node id is the run's first day and station, so the minimum id in a connected component is the event id.
    """
    polluted_df = daily_df.filter(col("pm10_mean") > threshold)
    runs_df = find_consecutive_runs(polluted_df, ["station_code"], "day_no").withColumn(
        "node", struct("first", "station_code")
    )
    nodes_df = materialize(runs_df.join(locations_df, "station_code", "left"), "spells")
    exploded_days = explode_tick_range(col("first"), col("last")).alias("day_no")

    edges_df = build_proximity_edges(
        nodes_df.filter(isnotnull("lat")).select("node", "lat", "lon", exploded_days),
        "day_no",
        max_km,
    )
    labelled_df = nodes_df.join(
        connected_components(edges_df), "node", "left"
    ).withColumn("event", coalesce("component", "node"))
    events_df = labelled_df.groupBy("event").agg(
        count("*").alias("spells"),
        F.sum("length").alias("station_days"),
        count_distinct("station_code").alias("stations"),
        clock.format_date(F.max("last")).alias("last_date"),
    )
    return (
        salted_join(
            labelled_df, materialize(events_df, "events"), ["event"], "spells", "node"
        )
        .select("*", exploded_days)
        .select(
            "station_code",
            clock.date_column(),
            clock.format_date(col("event.first")).alias("event_date"),
            col("event.station_code").alias("event_station"),
            "station_days",
            "stations",
            "last_date",
        )
    )

"""Check iterative and approximate queries, which have no SQL equivalent, against brute-force implementations."""

import datetime
import math

import numpy as np

from daylume.analysis import air
from daylume.analysis.dust_events import cluster_dust_events
from daylume.plans.learning.queries import clear_sky_uvi_curve
from daylume.plans.weather.queries import weather_coverage_approx
from tests.support import assert_same_rows, sunlit_minutes, table


def season(date: str) -> int:
    return (int(date[5:7]) + 9) % 12 // 3


def reference_clipped_stats(values: list[float]) -> tuple:
    inliers, iterations = np.array(values), 0
    while (is_outlier := inliers - (inliers.mean() + 2 * inliers.std()) > 1e-6).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        len(values),
        len(inliers),
        iterations,
        float(inliers.mean()),
        float(inliers.max()),
    )


def test_background_level_handles_ties_constants_and_slow_convergence(spark):
    groups = [
        [1.0] * 4 + [6.0],
        [33.3] * 50,
        [1e9 + 0.1] * 9 + [1e9 + 0.2],
        [7.0],
        [3.0**power for power in range(60)],
    ]
    rows = [
        (station, hour, value)
        for station, values in enumerate(groups)
        for hour, value in enumerate(values)
    ]
    levels_df = air.compute_background_levels(
        table(spark, rows, "station_code int, hour_no bigint, pm10 double")
    )
    assert_same_rows(
        levels_df,
        [
            (station, 3, *reference_clipped_stats(values))
            for station, values in enumerate(groups)
        ],
    )


def test_dust_events_cluster_transitively_across_days_and_stations(spark):
    # Stations 1 to 3 are in a line 16.7 km apart, station 4 is 20.1 km further, and station 5 has no coordinates.
    locations = [
        (1, 36.0, 127.0),
        (2, 36.15, 127.0),
        (3, 36.3, 127.0),
        (4, 36.481, 127.0),
    ]
    connected = [
        (3, 2046),
        (3, 2047),
        (3, 2048),
        (2, 2048),
        (2, 2049),
        (1, 2049),
        (2, 2050),
        (3, 2050),
    ]
    isolated = [(1, 2046), (4, 2047), (5, 2048), (2, 2052)]
    daily = [(*station_day, 80.5) for station_day in connected + isolated] + [
        (2, 2046, 80.0),
        (2, 2051, None),
    ]
    events_df = cluster_dust_events(
        table(spark, daily, "station_code bigint, day_no bigint, pm10_mean double"),
        table(spark, locations, "station_code bigint, lat double, lon double"),
    )
    expected = [(station, 3, 8, 3) for station, _ in connected] + [
        (station, station, 1, 1) for station, _ in isolated
    ]
    assert_same_rows(
        events_df.select("station_code", "event_station", "station_days", "stations"),
        expected,
    )

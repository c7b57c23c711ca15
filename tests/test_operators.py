"""Compare the generic operators with brute-force results, using small blocks to exercise block boundaries."""

import math
import random
import statistics
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from daylume.functions import clock
from daylume.operators import reshape, timeline
from daylume.operators.components import connected_components
from daylume.operators.key_filter import flag_candidate_keys
from daylume.operators.latest import get_latest_per_key
from daylume.operators.median import exact_median
from daylume.operators.proximity import build_proximity_edges, find_nearest_neighbours
from daylume.operators.skew import salted_join
from daylume.session import session_settings
from tests.support import (
    assert_same_rows,
    distance_km,
    reference_connected_components,
    table,
)

SERIES_SCHEMA = "key int, tick bigint, value int"


def random_series(density: float, seed: int = 1) -> list[tuple[int, int, int]]:
    rng = random.Random(seed)
    ticks = [
        (key, tick)
        for key in (1, 2)
        for tick in (*range(-20, 60), 500)
        if rng.random() < density
    ]
    return [(key, tick, rng.randrange(100)) for key, tick in ticks]


def test_latest_per_key_returns_one_whole_row(spark):
    df = table(
        spark,
        [(1, 1, 5), (1, 2, None), (1, None, 9), (None, 1, 1), (None, 1, 2)],
        SERIES_SCHEMA,
    )
    assert_same_rows(
        get_latest_per_key(df, ["key"], ["tick", "value"]), [(1, 2, None), (None, 1, 2)]
    )


def test_reshape_operators(spark):
    left = table(spark, [(1, None)], "a int, b int")
    right = table(spark, [(2, 1), (None, 1)], "b int, a int")
    assert_same_rows(reshape.union_all([left, right]), [(1, None), (1, 2), (1, None)])
    assert_same_rows(
        reshape.union_all([left, right.drop("a")]), [(1, None), (None, 2), (None, None)]
    )
    assert_same_rows(reshape.null_safe_anti_join(right, left, ["a", "b"]), [(2, 1)])
    assert_same_rows(
        reshape.merge_renamed_column(right, "a", "b"), [{"b": 2}, {"b": 1}]
    )
    assert reshape.merge_renamed_column(left, "a", "c").columns == ["c", "b"]
    assert reshape.merge_renamed_column(left, "c", "a").columns == ["a", "b"]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = flag_candidate_keys(
        spark.range(20_000), ["id"], spark.range(0, 20_000, 20), "listed", bits=1 << 17
    )
    candidate_ids = {row.id for row in flagged_df.filter("listed").collect()}
    assert candidate_ids >= set(range(0, 20_000, 20))
    assert len(candidate_ids) < 1300


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", col("id") % 2 * col("id"))
    counts_df = df.groupBy("key").count()
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = salted_join(df, counts_df, ["key"], "count", "id")
        assert_same_rows(
            joined_df, [(n % 2 * n, n, 1 if n % 2 else 10_000) for n in range(20_000)]
        )
        assert (
            max(
                size
                for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 5000
        )


def test_time_spines_include_both_endpoints(spark):
    days_df = spark.range(1).select(
        timeline.explode_day_range("2020-02-28", "2020-03-01").alias("day_no")
    )
    assert_same_rows(
        days_df.select(clock.date_column()),
        [("2020-02-28",), ("2020-02-29",), ("2020-03-01",)],
    )
    midnight = col("day_no") * 1440
    minutes_df = days_df.select(
        timeline.explode_tick_range(midnight, midnight + 1439).alias("minute_no")
    )
    minutes_df = minutes_df.select(clock.minute_column())
    stats = minutes_df.agg(
        count_distinct("minute"), F.min("minute"), F.max("minute")
    ).first()
    assert tuple(stats) == (4320, "2020-02-28 00:00", "2020-03-01 23:59")
    assert (
        spark.range(1)
        .select(timeline.explode_day_range("2020-01-02", "2020-01-01"))
        .isEmpty()
    )


def test_exact_median(spark):
    rng = random.Random(5)
    samplers = (
        lambda: rng.uniform(-1e9, 1e9),
        lambda: rng.randrange(3),
        lambda: 5000 + rng.random() / 1e3,
    )
    groups = [
        [float(sampler()) for _ in range(size)]
        for sampler in samplers
        for size in (1, 2, 3, 10, 101)
    ]
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ] + [(99, None)]
    medians_df = exact_median(
        table(spark, rows, "key int, value double"), ["key"], "value", "median"
    )
    assert_same_rows(
        medians_df, enumerate(map(statistics.median, groups)), tolerance=1e-15
    )


def test_trailing_windows_span_block_boundaries(spark):
    rows = random_series(0.7)
    expected = [
        (*row, sum(v for k, t, v in rows if k == row[0] and 0 <= row[1] - t <= 4))
        for row in rows
    ]

    def rolling_sum(window):
        return {"total": F.sum("value").over(window.rangeBetween(-4, 0))}

    assert_same_rows(
        timeline.with_trailing_window(
            table(spark, rows, SERIES_SCHEMA), ["key"], "tick", 4, rolling_sum, 4
        ),
        expected,
    )


def test_previous_value_is_found_across_empty_blocks(spark):
    rows = random_series(0.3)
    expected = [
        (*row, prev[2] if prev[0] == row[0] else None)
        for prev, row in zip([(0, 0, 0), *rows], rows)
    ]
    lagged_df = timeline.with_previous_value(
        table(spark, rows, SERIES_SCHEMA), ["key"], "tick", "value", "previous", block=3
    )
    assert_same_rows(lagged_df, expected)


@pytest.mark.parametrize("block", [1, 4, 2048])
def test_consecutive_runs_are_merged_across_blocks(spark, block):
    rows, expected = random_series(0.8), []
    for _, members in groupby(
        enumerate(rows), lambda item: (item[1][0], item[1][1] - item[0])
    ):
        keys, ticks, values = zip(*(row for _, row in members))
        expected.append((keys[0], ticks[0], ticks[-1], len(ticks), sum(values)))
    runs_df = timeline.find_consecutive_runs(
        table(spark, rows, SERIES_SCHEMA), ["key"], "tick", {"value": F.sum}, block
    )
    assert_same_rows(runs_df, expected)


def test_as_of_and_nearest_joins(spark):
    left = random_series(0.6)
    right = random_series(0.2, seed=2)
    left_df = table(
        spark,
        [(row_id, key, tick) for row_id, (key, tick, _) in enumerate(left)],
        "id int, key int, tick bigint",
    )
    right_df = table(spark, right, SERIES_SCHEMA)
    expected_as_of, expected_nearest = [], []
    for row_id, (key, tick, _) in enumerate(left):
        candidates = [
            (t - tick, value)
            for k, t, value in right
            if k == key and abs(t - tick) <= 3
        ]
        expected_as_of.append(
            (
                row_id,
                max(
                    (item for item in candidates if item[0] <= 0), default=(None, None)
                )[1],
            )
        )
        expected_nearest.append(
            (
                row_id,
                *min(
                    candidates,
                    key=lambda item: (abs(item[0]), item[0]),
                    default=(None, None),
                ),
            )
        )
    assert_same_rows(
        timeline.join_as_of(left_df, right_df, ["key"], "tick", 3, "matched").select(
            "id", "value"
        ),
        expected_as_of,
    )
    joined_df = timeline.join_nearest(left_df, right_df, "id", ["key"], "tick", 3)
    assert_same_rows(joined_df.select("id", "offset", "value"), expected_nearest)


def random_coordinates() -> list[tuple[float, float]]:
    rng = random.Random(9)
    dense = [(36 + rng.gauss(0, 1e-4), 127 + rng.gauss(0, 1e-4)) for _ in range(60)]
    sparse = [(rng.uniform(35, 37), rng.uniform(126, 128)) for _ in range(120)]
    outliers = [
        (89.99, 0),
        (89.98, 170),
        (10, 179.99),
        (10.001, -179.98),
        (-36.2, -53),
        (0, 0),
    ]
    return [*dense, *sparse, *outliers, *[(35.5, 127.5)] * 7]


@pytest.mark.parametrize("size", [1, 3, None])
def test_nearest_neighbours_are_exact(spark, size):
    points = dict(
        enumerate(random_coordinates()[-9:][:size] if size else random_coordinates())
    )
    expected = []
    for key, point in points.items():
        ranked = sorted(
            (distance_km(point, other), other_key)
            for other_key, other in points.items()
            if other_key != key
        )
        expected += [
            (key, rank, other_key, km)
            for rank, (km, other_key) in enumerate(ranked[:3], start=1)
        ]
    df = table(
        spark,
        [(key, *point) for key, point in points.items()],
        "key int, lat double, lon double",
    )
    assert_same_rows(find_nearest_neighbours(df, "key", 3), expected)


def test_proximity_edges_yield_same_components_as_all_pairs(spark):
    nodes = [
        (node % 2, node, *point) for node, point in enumerate(random_coordinates())
    ]
    pairs = [
        (a[1], b[1])
        for a, b in combinations(nodes, 2)
        if a[0] == b[0] and distance_km(a[2:], b[2:]) <= 20
    ]
    edges = build_proximity_edges(
        table(spark, nodes, "day int, node int, lat double, lon double"), "day", 20
    ).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        pairs
    )
    assert len(edges) < 2 * len(nodes) < len(pairs)


def test_connected_components_with_long_chains_and_hubs(spark):
    rng = random.Random(4)
    shuffled = rng.sample(range(1000), 300)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((node, node + 1) for node in range(1000, 1300)),
        *((3000, node) for node in range(2000, 2100)),
        *(
            (4000 + rng.randrange(200), 4000 + math.isqrt(rng.randrange(40_000)))
            for _ in range(120)
        ),
        (5000, 5000),
    ]
    assert dict(
        connected_components(table(spark, edges, "a int, b int")).collect()
    ) == reference_connected_components(edges)

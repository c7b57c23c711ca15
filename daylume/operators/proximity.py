"""Exact geospatial neighbour searches that avoid a cross join.

Locations are projected onto the unit sphere and joined on the cells of a 3D grid. Euclidean distance between the
projected points gives the same ordering as great-circle distance, with no discontinuity at the poles or the date line.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    cos,
    count,
    exists,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log2,
    radians,
    row_number,
    sequence,
    sin,
    struct,
)

from daylume.functions.angles import EARTH_RADIUS_KM, great_circle_km

_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]
# Level 0 is a single cell covering the globe. Each level halves the cell size, down to about 1.5 m.
_ROOT_CELL_SIZE = 4.0
_MAX_LEVEL = 24
_EPSILON = 1e-12


def find_nearest_neighbours(locations_df: DataFrame, key: str, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each row of ``key``, ``lat`` and ``lon``, with no distance limit.

    Returns ``key``, ``place`` (the 1-based rank), ``neighbour`` and ``km``; ties go to the lower key. Each location's
    search radius is bounded by the smallest cell that contains it and enough neighbours, so the grid resolution
    adapts to the local density.
    """
    points_df = _project_to_unit_sphere(locations_df.select(key, "lat", "lon"))
    # Among locations with identical coordinates, only the lowest k + 1 keys can be selected as neighbours.
    site_window = Window.partitionBy("lat", "lon").orderBy(key)
    eligible_df = points_df.withColumn("turn", row_number().over(site_window)).filter(
        col("turn") <= k + 1
    )
    grid_df = _explode_grid_levels(eligible_df)

    candidates_df = _explode_cells_in_radius(
        _with_search_radius(points_df, grid_df, key, k)
    ).join(
        grid_df.select(
            "level",
            *_CELL_COLUMNS,
            col(key).alias("neighbour"),
            struct("lat", "lon").alias("other"),
        ),
        ["level", *_CELL_COLUMNS],
    )
    return (
        candidates_df.filter(col("neighbour") != col(key))
        .withColumn(
            "km",
            great_circle_km(col("lat"), col("lon"), col("other.lat"), col("other.lon")),
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(key).orderBy("km", "neighbour")),
        )
        .filter(col("place") <= k)
        .select(key, "place", "neighbour", "km")
    )


def build_proximity_edges(
    nodes_df: DataFrame, group_col: str, max_km: float
) -> DataFrame:
    """Build edges ``a``, ``b`` with the same connectivity as linking all pairs of a group's nodes within ``max_km``.

    ``nodes_df`` has ``group_col``, ``node``, ``lat`` and ``lon``. Cells are small enough that all their nodes are in
    range of each other, so each node gets one edge to its cell's minimum node, and two cells share one edge if any of
    their sites are in range. The edge count is therefore linear in the number of nodes, not quadratic. Each cell
    collects its distinct sites, whose number is bounded by the size of the station network.
    """
    cell_size = 2 * math.sin(max_km / EARTH_RADIUS_KM / 2) / math.sqrt(3) - _EPSILON
    cell = struct(*(floor(col(axis) / cell_size).alias(axis) for axis in _AXES))
    grid_df = _project_to_unit_sphere(nodes_df).select(
        group_col, "node", cell.alias("cell"), struct("lat", "lon").alias("site")
    )
    cells_df = grid_df.groupBy(group_col, "cell").agg(
        F.min("node").alias("hub"), collect_set("site").alias("sites")
    )
    intra_cell_df = grid_df.join(cells_df, [group_col, "cell"]).select(
        col("node").alias("a"), col("hub").alias("b")
    )

    def in_range(site: Column) -> Callable[[Column], Column]:
        return (
            lambda other: great_circle_km(
                site["lat"], site["lon"], other["lat"], other["lon"]
            )
            <= max_km
        )

    inter_cell_df = (
        cells_df.join(
            _find_adjacent_cell_pairs(grid_df.select("cell").distinct()), "cell"
        )
        .join(
            cells_df.toDF(group_col, "other_cell", "other_hub", "other_sites"),
            [group_col, "other_cell"],
        )
        .filter(exists("sites", lambda site: exists("other_sites", in_range(site))))
        .select(col("hub").alias("a"), col("other_hub").alias("b"))
    )
    return intra_cell_df.unionByName(inter_cell_df)


def _project_to_unit_sphere(df: DataFrame) -> DataFrame:
    """Add Cartesian x, y and z, shifted into the range 0 to 2 so that the root cell contains every point."""
    lat, lon = radians("lat"), radians("lon")
    return df.withColumns(
        {"x": cos(lat) * cos(lon) + 1, "y": cos(lat) * sin(lon) + 1, "z": sin(lat) + 1}
    )


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate * F.pow(2.0, "level") / _ROOT_CELL_SIZE)


def _explode_grid_levels(points_df: DataFrame) -> DataFrame:
    levels_df = points_df.withColumn(
        "level", explode(sequence(lit(0), lit(_MAX_LEVEL)))
    )
    return levels_df.withColumns(
        {
            cell_col: _cell_index(col(axis))
            for axis, cell_col in zip(_AXES, _CELL_COLUMNS)
        }
    )


def _with_search_radius(
    points_df: DataFrame, grid_df: DataFrame, key: str, k: int
) -> DataFrame:
    """Add ``reach``, a radius guaranteed to contain ``k`` other points, or all of them if there are fewer."""
    bounds = [
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in _AXES
        for agg_fn in (F.min, F.max)
    ]
    dense_cells_df = (
        grid_df.groupBy("level", *_CELL_COLUMNS)
        .agg(count("*").alias("members"), *bounds)
        .filter((col("members") > k) | (col("level") == 0))
    )
    dx, dy, dz = (
        greatest(col(axis) - col(f"min_{axis}"), col(f"max_{axis}") - col(axis))
        for axis in _AXES
    )
    return (
        _explode_grid_levels(points_df)
        .join(dense_cells_df, ["level", *_CELL_COLUMNS])
        .groupBy(key, "lat", "lon", *_AXES)
        .agg((F.min(hypot(hypot(dx, dy), dz)) + _EPSILON).alias("reach"))
    )


def _explode_cells_in_radius(points_df: DataFrame) -> DataFrame:
    """Return one row per cell in each point's search radius, at the finest level that guarantees at most 27 cells."""
    radius = col("reach")
    level = least(floor(log2(_ROOT_CELL_SIZE / radius)), lit(_MAX_LEVEL))
    probes_df = points_df.withColumn("level", level.cast("int"))
    for axis, cell_col in zip(_AXES, _CELL_COLUMNS):
        index_range = sequence(
            _cell_index(col(axis) - radius), _cell_index(col(axis) + radius)
        )
        probes_df = probes_df.withColumn(cell_col, explode(index_range))
    return probes_df


def _find_adjacent_cell_pairs(occupied_cells_df: DataFrame) -> DataFrame:
    """Return unique pairs of occupied cells at most two apart on every axis. More distant cells are out of range."""
    probes_df = occupied_cells_df
    for axis in _AXES:
        index = col(f"cell.{axis}")
        probes_df = probes_df.withColumn(axis, explode(sequence(index - 2, index + 2)))
    return (
        probes_df.select("cell", struct(*_AXES).alias("other_cell"))
        .filter(col("cell") < col("other_cell"))
        .join(occupied_cells_df.toDF("other_cell"), "other_cell", "left_semi")
    )

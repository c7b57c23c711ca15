"""Rebuild measurements from the versioned cells of the minute store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from daylume.analysis.spectra import get_required_bands, derive_quantity
from daylume.functions.arrays import last_wins
from daylume.functions.integrals import band_integrals
from daylume.functions.numbers import to_number
from daylume.functions.spectra import SPECTRUM_TYPE
from daylume.operators.crowding import split_skewed_groups, num_partitions_for_groups
from daylume.sources.spectrometer import ATTRIBUTE_SECTIONS, COLUMN_FAMILIES
from daylume.workspace import materialize

_MINUTE_KEY = ("station_code", "rowkey")
# A cell uses about twice the memory of a reading, and a task holds it twice: once to sort and once to aggregate.
_AGGREGATION_WEIGHT = 4

_MAP_COLUMNS = (*ATTRIBUTE_SECTIONS, "uv")
STORED_MINUTE_SCHEMA = (
    f"station_code bigint, rowkey string, {', '.join(f'{name} map<string,string>' for name in _MAP_COLUMNS)}, "
    f"spectrum {SPECTRUM_TYPE}, leftovers bigint, stored_uvi double, uvi double"
)


def rebuild_measurements(versions: DataFrame) -> DataFrame:
    """Return one row per station and ``rowkey``, with each attribute's latest value and the last written spectrum.

    Versions are ordered by ``load_no``, if present, then ``written_at``. Stale wavelengths found only in earlier writes
    are counted as ``leftovers``. ``uvi`` is recomputed from the spectrum for comparison with ``stored_uvi``. Versions
    are deduplicated before a minute's cells are collected, so row size is bounded by the minute's distinct qualifiers.

    Cells are shuffled once, by minute, into partitions of a fixed size. Only skewed minutes need an extra shuffle
    before that, in which map-side aggregation drops their superseded versions.
    """
    order_by = [name for name in ("load_no", "written_at") if name in versions.columns]
    is_known_family = col("family").isin(*COLUMN_FAMILIES)
    cell_cols = (
        when(is_known_family, col(name)).alias(name)
        for name in ("family", "qualifier", "cell_value")
    )
    group_sizes = materialize(versions.groupBy(*_MINUTE_KEY).count(), "minute-sizes")
    skewed, non_skewed = split_skewed_groups(
        versions.select(*_MINUTE_KEY, *cell_cols, *order_by), _MINUTE_KEY, group_sizes
    )
    pre_aggregated = non_skewed.unionByName(_get_latest_versions(skewed, order_by))
    repartitioned = pre_aggregated.repartition(
        num_partitions_for_groups(group_sizes, _AGGREGATION_WEIGHT), *_MINUTE_KEY
    )
    latest_cells = _get_latest_versions(repartitioned, order_by).withColumn(
        "version", struct(*order_by)
    )

    def collect_family(family: str, *fields: Column | str) -> Column:
        return collect_list(
            when((col("family") == family) & isnotnull("qualifier"), struct(*fields))
        )

    point_fields = (
        to_number(col("qualifier")).alias("wl"),
        "qualifier",
        to_number(col("cell_value")).alias("ird"),
    )
    minutes = latest_cells.groupBy(*_MINUTE_KEY).agg(
        *(
            map_from_entries(
                sort_array(collect_family(name, "qualifier", "cell_value"))
            ).alias(name)
            for name in _MAP_COLUMNS
        ),
        collect_family("sp_ird", *point_fields, "version").alias("stored"),
        F.max(when(col("family") == "sp_ird", col("version"))).alias("last_version"),
    )

    numeric_cells = F.filter(
        "last_put", lambda cell: isnotnull(cell["wl"]) & isnotnull(cell["ird"])
    )
    points = transform(
        last_wins(sort_array(numeric_cells), "wl"),
        lambda cell: struct(cell["wl"], cell["ird"]),
    )
    return (
        minutes.withColumn(
            "last_put",
            F.filter("stored", lambda cell: cell["version"] == col("last_version")),
        )
        .withColumn("spectrum", points.cast(SPECTRUM_TYPE))
        .withColumns(
            {
                "leftovers": array_size("stored") - array_size("last_put"),
                "stored_uvi": to_number(try_element_at("uv", lit("uvi"))),
                "uvi": derive_quantity(
                    "uvi",
                    band_integrals(
                        col("spectrum"), get_required_bands(["uvi"])
                    ).getField,
                ),
            }
        )
    )


def _get_latest_versions(versions: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest version of each cell by ``order_by``, breaking ties by the greatest ``cell_value``."""
    return (
        versions.groupBy(*_MINUTE_KEY, "family", "qualifier")
        .agg(F.max(struct(*order_by, "cell_value")).alias("latest"))
        .select("*", "latest.*")
        .drop("latest")
    )

"""Band integrals of many spectra, computed in generated code."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, get, posexplode_outer, when

from daylume.functions.integrals import Band, step_count
from daylume.functions.weights import PUBLISHED_CURVES, ActionCurves


def integrate_bands(
    spectra: DataFrame,
    bands: Mapping[str, Band],
    curves: ActionCurves = PUBLISHED_CURVES,
    include_last: bool = False,
) -> DataFrame:
    """Replace the column ``spectrum`` by its integral over each named band; null for an empty spectrum.

    The other columns must together identify the row. Steps with a negative irradiance at either end add nothing.

    A spectrum is unrolled into its steps and summed again within the task that parsed it, so only one narrow row
    per spectrum is shuffled.
    """
    identity = [name for name in spectra.columns if name != "spectrum"]
    following = col("position") + 1
    steps = spectra.select(
        "*", posexplode_outer("spectrum").alias("position", "start")
    ).select(
        *identity,
        array_size("spectrum").alias("point_count"),
        "start",
        when(
            following <= step_count(col("spectrum"), include_last),
            get("spectrum", following),
        ).alias("end"),
    )
    heights = {
        f"{side}_{weighting}": col(f"{side}.ird")
        * curves.weight(weighting, col(f"{side}.wl"))
        for weighting in dict.fromkeys(band.weighting for band in bands.values())
        for side in ("start", "end")
    }
    is_clean = (col("start.ird") >= 0) & (col("end.ird") >= 0)
    steps = steps.withColumns(
        {"width": when(is_clean, col("end.wl") - col("start.wl")), **heights}
    )

    wl, width = col("start.wl"), col("width")
    zero_unless_empty = when(F.max("point_count") > 0, 0.0)
    totals = []
    for name, band in bands.items():
        area = band.area(
            width, col(f"start_{band.weighting}"), col(f"end_{band.weighting}")
        )
        totals.append(
            coalesce(F.sum(when(band.holds(wl), area)), zero_unless_empty).alias(name)
        )
    return steps.groupBy(*identity).agg(*totals)

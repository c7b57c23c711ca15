"""Health metrics for the instruments and the ingestion jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    substring,
    when,
)

from daylume.analysis.records import get_flat_number
from daylume.analysis.spectra import SUMMARY_BANDS
from daylume.functions import clock
from daylume.functions.integrals import band_integrals
from daylume.functions.numbers import ratio
from daylume.functions.text import folder_of
from daylume.operators.median import exact_median
from daylume.operators.reshape import union_all
from daylume.sources.screening import ValidationResult
from daylume.sources.spectrometer import spectrum, split_sections
from daylume.workspace import materialize


@dataclass(frozen=True)
class LoaderSpec:
    """A loader's input DataFrame, its parser, and the names of its ID, arrival time and body columns."""

    inputs: DataFrame
    parse: Callable[[DataFrame], ValidationResult]
    id_column: str
    arrival_column: str
    body_column: str


def compute_instrument_health(files: DataFrame) -> DataFrame:
    """Report file validity, detector temperature, noise and the computed-to-reported UVA ratio per station and folder."""
    keys = ["station_code", "folder"]
    file_metrics = (
        split_sections(files)
        .withColumn("spectrum", spectrum())
        .select(
            "station_code",
            folder_of(col("file_path")).alias("folder"),
            "valid",
            "timed",
            array_size("spectrum").alias("points"),
            array_size(F.filter("spectrum.ird", lambda ird: ird < 0)).alias(
                "negative_points"
            ),
            get_flat_number("CCDTemperature").alias("ccd_temp"),
            get_flat_number("UVA").alias("cas_uva"),
            band_integrals(col("spectrum"), {"uva": SUMMARY_BANDS["uva"]})["uva"].alias(
                "uva"
            ),
        )
    )
    file_metrics = materialize(file_metrics, "health")
    totals = file_metrics.groupBy(*keys).agg(
        count("*").alias("files"),
        count_if("valid").alias("valid_files"),
        count_if("timed").alias("timed_files"),
        count_if(col("points") == 0).alias("empty_spectra"),
        avg("ccd_temp").alias("mean_ccd_temp"),
        F.max("ccd_temp").alias("max_ccd_temp"),
        ratio(F.sum("negative_points"), F.sum("points")).alias("negative_share"),
    )
    computed = col("uva")
    reported = col("cas_uva")
    ratios = file_metrics.withColumn(
        "uva_ratio", when((computed > 0) & (reported > 0), computed / reported)
    )
    return totals.join(
        exact_median(ratios, keys, "uva_ratio", "median_uva_ratio"), keys, "left"
    )


def ingest_audit(loaders: dict[str, LoaderSpec]) -> DataFrame:
    """Count inputs, null inputs, inputs with no valid rows, and output rows per job and local month of arrival."""

    def count_rows_per_input(job: str, loader: LoaderSpec) -> DataFrame:
        annotated = loader.inputs.withColumns(
            {
                "day_no": clock.local_day(col(loader.arrival_column)),
                "is_null": isnull(loader.body_column),
            }
        )
        return (
            loader.parse(annotated)
            .rows.groupBy(loader.id_column, "day_no", "is_null")
            .agg(count_if(isnull("reason")).alias("rows"))
            .select(lit(job).alias("job"), "day_no", "is_null", "rows")
        )

    return (
        union_all(
            [count_rows_per_input(job, loader) for job, loader in loaders.items()]
        )
        .groupBy(
            "job", substring(clock.format_date(col("day_no")), 1, 7).alias("year_month")
        )
        .agg(
            count("*").alias("inputs"),
            count_if("is_null").alias("null_inputs"),
            count_if(col("rows") == 0).alias("barren_inputs"),
            F.sum("rows").alias("rows_out"),
        )
    )

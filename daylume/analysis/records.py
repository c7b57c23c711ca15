"""Output formats for a full measurement: column families, a flat record, or a JSON document.

Each format is built from a single file's row, so none requires a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    map_from_entries,
    replace,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
)

from daylume.analysis.flat_names import FLAT_COLUMN_NAMES, FLAT_TEXT_KEYS
from daylume.analysis.spectra import (
    UV_QUANTITIES,
    VISIBLE_QUANTITIES,
    get_required_bands,
    get_latest_per_minute,
    derive_quantity,
)
from daylume.functions import rowwise
from daylume.functions.arrays import non_null_entries, let
from daylume.functions.clock import floor_div, format_rowkey
from daylume.functions.integrals import band_integrals
from daylume.functions.numbers import is_number, plain_decimal, to_number, to_text
from daylume.functions.text import file_name, first_word
from daylume.functions.weights import PUBLISHED_CURVES, ActionCurves
from daylume.operators.key_filter import split_by_key_filter
from daylume.operators.reshape import stack_variants
from daylume.sources.spectrometer import (
    COLUMN_FAMILIES,
    attribute,
    parse_attributes,
    measurements,
    spectrum,
)
from daylume.workspace import materialize

# Measurement conditions that the instrument writes with a unit suffix.
DETECTOR_TEMPERATURES = ("CCDTemperature", "DCCCDTemperature")
STANDARD_RENDERING_INDICES = tuple(f"CRI/CRI{number:02}" for number in range(1, 9))

# Column families included in each document category.
DOCUMENT_FAMILIES = {
    "all": COLUMN_FAMILIES,
    "basic": tuple(family for family in COLUMN_FAMILIES if family != "sp_ird"),
    "ird": ("sp_ird",),
}
# Column families searched for a flat record key, highest precedence first.
_FLAT_PRECEDENCE = ("uv", "results", "measurement_conditions", "general_information")


def with_families(
    sections: DataFrame,
    curves: ActionCurves = PUBLISHED_CURVES,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``spectrum`` and the five column families as string maps, including all values derived from the file.

    Units are stripped from detector temperatures, the file path and name are added to the general information, the
    wavelength ratios are added to the results, and ``uv`` holds the UV quantities. A query computes only the families
    it selects. Pass ``only`` to further restrict it to the named attributes and derived quantities.
    """
    requested = [
        name
        for name in (*VISIBLE_QUANTITIES, *UV_QUANTITIES)
        if only is None or name in only
    ]
    integrated = sections.withColumn("spectrum", spectrum()).withColumn(
        "integrals",
        band_integrals(col("spectrum"), get_required_bands(requested), curves),
    )

    def derive_columns(names: Sequence[str]) -> dict[str, Column]:
        return {
            name: to_text(derive_quantity(name, col("integrals").getField))
            for name in names
            if name in requested
        }

    path = col("file_path")
    temperatures = {
        key: first_word(attribute("measurement_conditions", key))
        for key in DETECTOR_TEMPERATURES
    }
    file_metadata = {"file_abs_path": path, "file_name": file_name(path)}
    wavelengths = transform("spectrum.wl", plain_decimal)
    return integrated.withColumns(
        {
            "measurement_conditions": parse_attributes(
                "measurement_conditions", temperatures, only
            ),
            "results": parse_attributes(
                "results", derive_columns(VISIBLE_QUANTITIES), only
            ),
            "general_information": parse_attributes(
                "general_information", file_metadata, only
            ),
            "sp_ird": map_from_arrays(
                wavelengths, col("spectrum.ird").cast("array<string>")
            ),
            "uv": map_from_entries(non_null_entries(derive_columns(UV_QUANTITIES))),
        }
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest timestamped file per station and minute, split into sections, with ``rowkey`` and ``written_at``.

    Duplicate keys are found using only the key columns, and only files with those keys are shuffled for deduplication.
    """
    timestamped = measurements(files).filter(isnotnull("second_no"))
    key_cols = ["station_code", floor_div(col("second_no"), 60).alias("minute_no")]
    duplicate_keys = (
        timestamped.groupBy(*key_cols).count().filter(col("count") > 1).drop("count")
    )
    duplicate_files, unique_files = split_by_key_filter(
        timestamped, key_cols, materialize(duplicate_keys, "contested-minutes")
    )
    latest = get_latest_per_minute(duplicate_files).unionByName(
        unique_files.select("*", key_cols[1]).drop("second_no")
    )
    return latest.withColumns(
        {"rowkey": format_rowkey(col("minute_no")), "written_at": col("landed_at")}
    )


def split_number_and_text(value: Column) -> list[Column]:
    """Split a value into ``number_value`` and ``text_value`` columns, at most one of which is non-null."""
    return [
        to_number(value).alias("number_value"),
        when(~is_number(value), value).alias("text_value"),
    ]


def look_up_attributes(
    files: DataFrame, names: Sequence[str], curves: ActionCurves = PUBLISHED_CURVES
) -> DataFrame:
    """For each measurement and attribute name, return the first column family that contains it, and its value.

    Numeric names are also matched against the spectrum's wavelengths.
    """

    def find_first_match(name: Column) -> Column:
        point_index = (array_position("spectrum.wl", to_number(name)) - 1).cast("int")
        values = {family: try_element_at(family, name) for family in COLUMN_FAMILIES}
        values["sp_ird"] = to_text(get("spectrum", point_index)["ird"])
        candidates = array(
            *(array(lit(family), value) for family, value in values.items())
        )
        first_match = get(
            F.filter(candidates, lambda candidate: isnotnull(candidate[1])), 0
        )
        return struct(name.alias("attribute"), first_match.alias("hit"))

    matches = transform(lit(list(names)).cast("array<string>"), find_first_match)
    return (
        with_families(measurements(files), curves, only=names)
        .select("file_path", inline(matches))
        .select(
            "file_path",
            "attribute",
            get("hit", 0).alias("found_in"),
            *split_number_and_text(get("hit", 1)),
        )
    )


def flat_records(
    files: DataFrame, curves: ActionCurves = PUBLISHED_CURVES
) -> DataFrame:
    """Return one wide row per measurement, with a column per ``FLAT_COLUMN_NAMES`` entry. Other attributes are dropped."""

    def get_value(key: Column) -> Column:
        return coalesce(*(try_element_at(family, key) for family in _FLAT_PRECEDENCE))

    numeric_keys = [key for key in FLAT_COLUMN_NAMES if key not in FLAT_TEXT_KEYS]
    numeric_values = transform(transform(lit(numeric_keys), get_value), to_number)
    text_cols = {FLAT_COLUMN_NAMES[key]: get_value(lit(key)) for key in FLAT_TEXT_KEYS}
    return (
        with_families(measurements(files), curves)
        .withColumns({**text_cols, "numbers": numeric_values})
        .selectExpr(
            "station_code",
            "datetime",
            *text_cols,
            *(
                f"numbers[{i}] AS {FLAT_COLUMN_NAMES[key]}"
                for i, key in enumerate(numeric_keys)
            ),
        )
    )


def get_flat_number(key: str) -> Column:
    """Return the flat record's numeric value for a non-derived attribute, without building the column families."""
    condition_value = attribute("measurement_conditions", key)
    if key in DETECTOR_TEMPERATURES:
        condition_value = first_word(condition_value)
    return let(
        coalesce(
            attribute("results", key),
            condition_value,
            attribute("general_information", key),
        ),
        to_number,
    )


def documents(
    files: DataFrame,
    categories: Sequence[str] = tuple(DOCUMENT_FAMILIES),
    curves: ActionCurves = PUBLISHED_CURVES,
) -> DataFrame:
    """Serialise each measurement to one JSON ``document`` per ``category``, with its families' count of ``entries``.

    A category is either a key of ``DOCUMENT_FAMILIES`` or a single column family, which produces a flat object of that
    family's entries. Numeric values become JSON numbers. In the ``DOCUMENT_FAMILIES`` categories, wavelength keys use
    ``_`` as the decimal point, because document stores treat a dot as a path separator. Each family is serialised once,
    regardless of how many categories include it.
    """
    families_by_category = DOCUMENT_FAMILIES | {
        family: (family,) for family in COLUMN_FAMILIES
    }
    if unknown := [
        category for category in categories if category not in families_by_category
    ]:
        raise ValueError(
            f"unknown category {unknown[0]!r}; choose from {tuple(families_by_category)}"
        )

    def to_variant(_: Column, text: Column) -> Column:
        return coalesce(to_number(text).cast("variant"), text.cast("variant"))

    def serialise_family(family: str, decimal_point: str = "_") -> Column:
        if family != "sp_ird":
            return to_json(transform_values(family, to_variant))
        keys = transform(
            "spectrum.wl",
            lambda wl: replace(plain_decimal(wl), lit("."), lit(decimal_point)),
        )
        return to_json(map_from_arrays(keys, "spectrum.ird"))

    def build_document(category: str) -> dict[str, Column]:
        if category in COLUMN_FAMILIES:
            json_column = (
                "dotted_spectrum" if category == "sp_ird" else f"{category}_json"
            )
            return {"entries": col(f"{category}_size"), "document": col(json_column)}
        families = DOCUMENT_FAMILIES[category]
        members = {family: col(f"{family}_json") for family in families}
        body = members if category == "ird" else {"data": _json_object(members)}
        return {
            "entries": sum(col(f"{family}_size") for family in families),
            "document": _json_object({"datetime": col("datetime_json"), **body}),
        }

    required_families = dict.fromkeys(
        family for category in categories for family in families_by_category[category]
    )
    serialised = with_families(measurements(files), curves).select(
        "file_path",
        "datetime",
        coalesce(to_json(col("datetime").cast("variant")), lit("null")).alias(
            "datetime_json"
        ),
        *(
            serialise_family(family).alias(f"{family}_json")
            for family in required_families
        ),
        serialise_family("sp_ird", ".").alias("dotted_spectrum"),
        *(
            size("spectrum" if family == "sp_ird" else family).alias(f"{family}_size")
            for family in required_families
        ),
    )
    stacked = serialised.select(
        "file_path",
        "datetime",
        stack_variants("category", {name: build_document(name) for name in categories}),
    )
    return stacked.select("file_path", "category", "datetime", "entries", "document")


def compute_result_statistics(
    files: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Compute the sum, mean, max and min of the given results per measurement; null unless all are ``present``."""
    raw_values = array(*(attribute("results", key) for key in keys))
    values = [get("values", i) for i in range(len(keys))]
    return (
        measurements(files)
        .select("file_path", transform(raw_values, to_number).alias("values"))
        .select(
            "file_path",
            rowwise.row_count(*values).alias("present"),
            rowwise.row_sum(*values).alias(f"{prefix}_sum"),
            rowwise.row_mean(*values).alias(f"{prefix}_avg"),
            rowwise.row_max(*values).alias(f"{prefix}_max"),
            rowwise.row_min(*values).alias(f"{prefix}_min"),
        )
    )


def _json_object(members: dict[str, Column]) -> Column:
    """Build a JSON object from members whose values are already serialised as JSON."""
    pairs = (concat(lit(f'"{name}":'), value) for name, value in members.items())
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))

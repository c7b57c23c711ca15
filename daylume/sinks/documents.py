"""Document collections: append-only JSON Lines directories, queried with equality filters."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from daylume.operators.evaluation import compute_once
from daylume.operators.reshape import create_empty_df
from daylume.sinks.tables import isolated_writer
from daylume.storage import StoragePath

FieldPath = str | Sequence[str]
Scalar = str | float | bool


def append_documents(documents_df: DataFrame, root: str) -> None:
    """Append each JSON ``document`` to the collection for its ``category``, preserving existing documents."""
    isolated_writer(documents_df.select("category", "document")).partitionBy(
        "category"
    ).mode("append").text(root)


def read_collection(spark: SparkSession, root: str, category: str) -> DataFrame:
    """Read one collection as JSON strings in a ``document`` column."""
    path = StoragePath(spark, root) / f"category={category}"
    return (
        spark.read.text(str(path)).toDF("document")
        if path.exists()
        else create_empty_df(spark, "document string")
    )


def find_documents(
    collection_df: DataFrame, wanted: Mapping[FieldPath, Scalar]
) -> DataFrame:
    """Return the documents that match every field in ``wanted`` by value and JSON type, as a variant column.

    Strings match exactly and numbers by value, so 3 matches ``3.0`` but not ``"3"``.
    """
    matched_df = compute_once(collection_df, document=try_parse_json("document"))
    for path, value in wanted.items():
        extract_field = (
            boolean_field
            if isinstance(value, bool)
            else text_field if isinstance(value, str) else number_field
        )
        matched_df = matched_df.filter(extract_field(path) == value)
    return matched_df


def text_field(path: FieldPath) -> Column:
    """Extract a string field from a parsed document, or null if it is not a string.

    ``path`` is dot-separated, or a tuple if field names contain dots.
    """
    return _extract_typed_field(path, "STRING", "string")


def number_field(path: FieldPath) -> Column:
    """Extract a numeric field from a parsed document, or null if it is not a number."""
    return _extract_typed_field(path, "BIGINT|DECIMAL|DOUBLE", "double")


def boolean_field(path: FieldPath) -> Column:
    """Extract a boolean field from a parsed document, or null if it is not a boolean."""
    return _extract_typed_field(path, "BOOLEAN", "boolean")


def _extract_typed_field(
    path: FieldPath, json_type_pattern: str, data_type: str
) -> Column:
    field_names = path.split(".") if isinstance(path, str) else path
    json_path = "".join(
        f"[{json.dumps(name, ensure_ascii=False)}]" for name in field_names
    )
    value = try_variant_get("document", f"${json_path}", "variant")
    return when(
        schema_of_variant(value).rlike(rf"\A(?:{json_type_pattern})"),
        value.try_cast(data_type),
    )

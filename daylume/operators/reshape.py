"""Helpers for creating, combining and reshaping DataFrames and aligning their schemas."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, equal_null, inline, lit, struct
from pyspark.sql.types import StructType

from daylume.functions.arrays import array_literal


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match a DDL ``schema``."""
    struct_type = StructType.fromDDL(schema)
    return df.select(*struct_type.names).to(struct_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of numeric or string literals, such as model parameters, without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = array_literal(
        (dict(zip(struct_type.names, row)) for row in rows),
        f"array<{struct_type.simpleString()}>",
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer knows is empty."""
    return create_literal_df(spark, [], schema).limit(0)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_variants(
    label_col: str, variants: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Return a generator expression with one row per variant: its name in ``label_col``, followed by its columns."""
    return inline(
        array(
            *(
                struct(
                    lit(variant).alias(label_col),
                    *(value.alias(name) for name, value in columns.items()),
                )
                for variant, columns in variants.items()
            )
        )
    )


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no match in ``right_df`` on ``keys``, treating nulls as equal."""
    right_df = right_df.select(*(col(key).alias(f"known_{key}") for key in keys))
    return left_df.join(
        right_df, [equal_null(key, f"known_{key}") for key in keys], "left_anti"
    )


def merge_renamed_column(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename column ``old_name`` to ``new_name`` if present. If both exist, coalesce them, preferring ``new_name``."""
    if old_name not in df.columns:
        return df
    if new_name not in df.columns:
        return df.withColumnRenamed(old_name, new_name)
    return df.withColumn(new_name, coalesce(new_name, old_name)).drop(old_name)

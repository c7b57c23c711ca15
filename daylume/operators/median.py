"""Exact medians of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, count, floor, isnotnull

_BUCKETS_PER_LOG_UNIT = 1024


def exact_median(
    df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median of ``input_col`` as ``output_col``. Keys must not be null.

    Null values are ignored, and groups with no non-null values are omitted.

    Spark's built-in median holds all of a group's values in one task's memory. Instead, a histogram with buckets about
    0.1 percent wide locates the median, and only the distinct values in those one or two buckets are sorted.
    """
    value_counts_df = (
        df.filter(isnotnull(input_col))
        .dropna(subset=list(keys))
        .groupBy(*keys, col(input_col).cast("double").alias("value"))
        .agg(count("*").alias("weight"))
        .withColumn("bucket", floor(asinh("value") * _BUCKETS_PER_LOG_UNIT))
        .dropna(subset="bucket")
    )
    window = Window.partitionBy(*keys)
    median_buckets_df = (
        value_counts_df.groupBy(*keys, "bucket")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "total": F.sum("weight").over(window),
                "upto": F.sum("weight").over(window.orderBy("bucket")),
            }
        )
        .filter(_contains_median_rank())
        .select(*keys, "bucket", "total", (col("upto") - col("weight")).alias("below"))
    )
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("value")
    return (
        value_counts_df.join(median_buckets_df, [*keys, "bucket"])
        .withColumn("upto", col("below") + F.sum("weight").over(bucket_window))
        .filter(_contains_median_rank())
        .groupBy(*keys)
        .agg(avg("value").alias(output_col))
    )


def _contains_median_rank() -> Column:
    """Return whether the rank range ``(upto - weight, upto]`` contains a median rank of ``total`` values."""
    return col("total").between(2 * (col("upto") - col("weight")), 2 * col("upto"))

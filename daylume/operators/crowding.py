"""Separate skewed groups from those small enough to process in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daylume.operators.key_filter import split_by_key_filter
from daylume.operators.sizing import TASK_ROWS, num_partitions_for_count

# Groups up to this size are small relative to a task, so partitioning by group key keeps tasks balanced.
CROWDED_ABOVE = TASK_ROWS // 100


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], group_sizes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows of possibly skewed groups and rows of definitely unskewed ones, keeping groups intact.

    ``group_sizes_df`` holds each group's ``count`` and is read several times, so it should be materialized. If no
    group is skewed, the optimizer knows the first result is empty and prunes it from the plan along with its scan.
    """
    skewed_keys_df = group_sizes_df.filter(col("count") > CROWDED_ABOVE).select(*keys)
    if skewed_keys_df.isEmpty():
        return df.limit(0), df
    return split_by_key_filter(df, keys, skewed_keys_df)


def num_partitions_for_groups(group_sizes_df: DataFrame, weight: int = 1) -> int:
    """Return the number of fixed-size partitions needed for the total ``count`` in ``group_sizes_df``."""
    return num_partitions_for_count(
        group_sizes_df.sparkSession,
        group_sizes_df.agg(F.sum("count")).first()[0] or 0,
        weight,
    )

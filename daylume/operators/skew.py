"""Salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Target number of rows per salt value in a skewed group. The group's lookup row is replicated once per salt value.
ROWS_PER_SALT = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    on: Sequence[str],
    size_col: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` many-to-one with ``groups_df``, salting skewed keys to spread their rows across tasks.

    ``groups_df`` holds each group's row count in ``size_col`` and is read several times, so it should be materialized.
    ``salt_by`` is any column that varies within a group. A group is skewed if it alone exceeds half of an average
    partition, so the broadcast has at most two rows per shuffle partition.
    """
    keys = list(on)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    skew_threshold = groups_df.agg(F.sum(size_col) / (2 * num_partitions)).scalar()
    skewed_salt_count = least(
        ceil(col(size_col) / ROWS_PER_SALT), lit(4 * num_partitions)
    )
    is_skewed = (col(size_col) > ROWS_PER_SALT) & (col(size_col) > skew_threshold)
    skewed_df = broadcast(
        groups_df.filter(is_skewed).select(*keys, skewed_salt_count.alias("_salts"))
    )
    salt_count = coalesce("_salts", lit(1))
    salted_df = df.join(skewed_df, keys, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), salt_count)
    )
    replicated_df = groups_df.join(skewed_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )

"""Seeded random ordering, and distributed running totals for windows too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, shiftrightunsigned, struct, xxhash64

from daylume.operators.skew import get_shuffle_partitions

# Use several range buckets per partition to balance task sizes.
RANGES_PER_PARTITION = 8


def seeded_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``seed`` and ``key_cols``."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(1 << 53)


def with_total_before(
    rows: DataFrame,
    place: str,
    ties: Sequence[str],
    within: Sequence[str] = (),
    **amounts: Column
) -> DataFrame:
    """Add a column for each of ``amounts`` with its exclusive running total, partitioned by ``within``.

    Rows are ordered by ``place``, which should be roughly uniform over [0, 1], and then by ``ties``. This is a range
    sort with fixed boundaries: each bucket of ``place`` is sorted independently and offset by the totals of the
    preceding buckets. A group of any size is therefore spread across all tasks, and a retried task receives the same
    rows. ``rows`` is scanned twice.
    """
    num_buckets = RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    bucket_id = floor(col(place) * num_buckets).alias("number")
    bucketed = rows.withColumn("_range", struct(*within, bucket_id))

    def sum_preceding(window: Window, amount: Column) -> Column:
        return (
            F.sum(amount).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - amount
        )

    sums = bucketed.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    group_window = Window.partitionBy(
        *(col("_range")[name] for name in within)
    ).orderBy("_range.number")
    offsets = sums.select(
        "_range",
        struct(*(sum_preceding(group_window, col(n)).alias(n) for n in amounts)).alias(
            "_offset"
        ),
    )
    bucket_window = Window.partitionBy("_range").orderBy(place, *ties)
    totals = {
        name: col("_offset")[name] + sum_preceding(bucket_window, amount)
        for name, amount in amounts.items()
    }
    return (
        bucketed.join(offsets.hint("shuffle_hash"), "_range")
        .withColumns(totals)
        .drop("_range", "_offset")
    )

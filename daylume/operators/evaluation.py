"""Helpers that control where and how often the expensive steps of a query plan are evaluated."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(
    rows: DataFrame, keep: Sequence[str] = (), **columns: Column
) -> DataFrame:
    """Add ``columns`` and prevent later filters from re-evaluating them or the existing columns in ``keep``.

    Predicate pushdown inlines projected expressions into the filter, which re-parses a file for every condition on
    the result. Spark cannot push such a filter through a generator, so a single-row generator acts as a barrier.
    """
    computed_cols = [*keep, *columns]
    other_cols = [name for name in rows.columns if name not in computed_cols]
    return rows.withColumns(columns).select(
        *other_cols, inline(array(struct(*computed_cols)))
    )


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits, as with a small, highly compressed table.

    A scan that already uses at least half of the cores, as any large table does, is returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, unique_key)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join on an input that grows with the archive, so that neither side is broadcast.

    Spark estimates table sizes from file sizes, and these tables compress up to 40x, so millions of rows can fall
    below the broadcast threshold.
    """
    return rows.hint("merge")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

"""Per-source aggregates and lookups. A corpus has few enough sources to plan with them on the driver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col

from daylume.operators.reshape import create_literal_df

Source = str | None

# One row per source is collected and broadcast, so the number of sources is capped.
MAX_SOURCES = 100_000


def aggregate_by_source(df: DataFrame, total: Column) -> dict[Source, int]:
    """Collect the aggregate ``total`` for each source, ordered by code point with null last.

    Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    totals = (
        df.groupBy("source")
        .agg(total)
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them into fewer"
        )
    return dict(totals)


def join_source_values(
    df: DataFrame, source_values: Sequence[tuple], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by broadcast-joining ``source_values``, one ``(source, *values)`` tuple per source."""
    lookup_df = create_literal_df(
        df.sparkSession, source_values, f"listed_source string, {schema}"
    )
    return df.join(
        broadcast(lookup_df), col("source").eqNullSafe(col("listed_source"))
    ).drop("listed_source")

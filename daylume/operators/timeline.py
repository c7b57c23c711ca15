"""Operators on time series indexed by an integer time step, a *tick*, such as ``hour_no`` or ``minute_no``.

A series has at most one row per key and tick. Windows are partitioned into fixed-size blocks of ticks, so the size
of each sorted window partition is bounded by the block size rather than by the length of a station's history.
"""

import datetime
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnull,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from daylume.functions.clock import floor_div
from daylume.operators.evaluation import disable_broadcast
from daylume.operators.latest import get_latest_per_key

BLOCK_TICKS = 2048

_EPOCH = datetime.date(1970, 1, 1)


def explode_day_range(first_date: str, last_date: str) -> Column:
    """Generate one row per epoch day number between two ``yyyy-MM-dd`` dates, inclusive."""
    start, end = (
        (datetime.date.fromisoformat(date) - _EPOCH).days
        for date in (first_date, last_date)
    )
    return explode_tick_range(lit(start).cast("bigint"), lit(end))


def explode_tick_range(first: Column, last: Column) -> Column:
    """Generate one row per integer from ``first`` to ``last`` inclusive, or no rows if ``last`` is smaller."""
    return explode(when(first <= last, sequence(first, last)))


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    block: int = BLOCK_TICKS,
) -> DataFrame:
    """Add window columns that look back at most ``lookback`` ticks.

    ``build_columns`` receives a window ordered by tick. Each block's last ``lookback`` ticks are copied into the next.
    """
    if lookback > block:
        raise ValueError(f"a reach of {lookback} ticks does not fit blocks of {block}")
    row_block = floor_div(col(tick_col), block)
    blocks = array_distinct(
        array(row_block, floor_div(col(tick_col) + lookback, block))
    )
    return (
        df.withColumn("block", explode(blocks))
        .withColumns(
            build_columns(Window.partitionBy(*keys, "block").orderBy(tick_col))
        )
        .filter(col("block") == row_block)
        .drop("block")
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    value_col: str,
    output_col: str,
    block: int = BLOCK_TICKS,
) -> DataFrame:
    """Add ``output_col`` with the non-null ``value_col`` of the key's previous row, regardless of the time gap.

    The result is null for a key's first row. The first row of a block gets its value from a table of block-end
    values, which has one row per key and block.
    """
    blocked_df = df.withColumn("block", floor_div(col(tick_col), block))
    carryover_df = (
        blocked_df.groupBy(*keys, "block")
        .agg(max_by(value_col, tick_col).alias("closing"))
        .select(
            *keys,
            "block",
            lag("closing")
            .over(Window.partitionBy(*keys).orderBy("block"))
            .alias("opening"),
        )
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(tick_col)
    return (
        blocked_df.join(carryover_df, [*keys, "block"])
        .withColumn(output_col, coalesce(lag(value_col).over(block_window), "opening"))
        .drop("block", "opening")
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
    block: int = BLOCK_TICKS,
) -> DataFrame:
    """Return one row per maximal run of consecutive ticks, with its ``first``, ``last`` and ``length``.

    ``aggregations`` maps columns to aggregates that can be reapplied to partial results, such as ``F.sum`` and
    ``F.max``. Runs are found within each block; only those touching a block boundary (at most two per block) are
    then merged per key.
    """
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in (aggregations or {}).items()
    ]
    first, last = col("first"), col("last")
    length = last - first + 1

    # Gaps and islands: the tick minus the row number is constant within a run, so it serves as the run ID.
    partial_runs_df = (
        df.withColumn("block", floor_div(col(tick_col), block))
        .withColumn(
            "run",
            col(tick_col)
            - row_number().over(Window.partitionBy(*keys, "block").orderBy(tick_col)),
        )
        .groupBy(*keys, "block", "run")
        .agg(F.min(tick_col).alias("first"), F.max(tick_col).alias("last"), *agg_exprs)
    )
    is_interior = (pmod(first, block) != 0) & (pmod(last + 1, block) != 0)
    return (
        partial_runs_df.withColumn("inner", when(is_interior, first))
        .withColumn(
            "run",
            last
            - F.sum(length).over(Window.partitionBy(*keys, "inner").orderBy("first")),
        )
        .groupBy(*keys, "inner", "run")
        .agg(F.min(first).alias("first"), F.max(last).alias("last"), *agg_exprs)
        .select(*keys, "first", "last", length.alias("length"), *(aggregations or {}))
    )


def join_as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    tolerance: int,
    matched_tick_col: str,
    block: int = BLOCK_TICKS,
) -> DataFrame:
    """Left-join each row to the latest row of ``right_df`` at the same tick or up to ``tolerance`` ticks earlier.

    Both sides are unioned, shuffled once by key and block, and scanned in tick order. Rows at the end of each block of
    ``right_df`` are copied into the next. Unmatched rows are kept with nulls. The result retains the ``block`` column
    it is partitioned by, so a downstream join on it needs no further shuffle.
    """
    value_cols = [name for name in right_df.columns if name not in (*keys, tick_col)]
    candidates_df = right_df.dropna(subset=[*keys, tick_col]).select(
        *keys,
        tick_col,
        explode_tick_range(
            floor_div(col(tick_col), block), floor_div(col(tick_col) + tolerance, block)
        ).alias("block"),
        struct(col(tick_col).alias(matched_tick_col), *value_cols).alias("offer"),
    )
    union_df = left_df.withColumn("block", floor_div(col(tick_col), block)).unionByName(
        candidates_df, allowMissingColumns=True
    )
    right_first_window = Window.partitionBy(*keys, "block").orderBy(
        tick_col, isnull("offer")
    )
    running_window = right_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_recent = col(tick_col) - col("latest")[matched_tick_col] <= tolerance
    matched_cols = (
        when(is_recent, col("latest")[name]).alias(name)
        for name in (*value_cols, matched_tick_col)
    )
    return (
        union_df.withColumn(
            "latest", F.last("offer", ignorenulls=True).over(running_window)
        )
        .filter(isnull("offer"))
        .select(*left_df.columns, *matched_cols, "block")
    )


def join_nearest(
    left_df: DataFrame,
    right_df: DataFrame,
    row_key: str,
    keys: Sequence[str],
    tick_col: str,
    tolerance: int,
) -> DataFrame:
    """Left-join each row to the row of ``right_df`` nearest in time, adding the signed tick difference as ``offset``.

    Ties go to the earlier row. Rows with no match within ``tolerance`` ticks are kept with nulls. Each row is joined
    only to the (at most two) blocks of ``right_df`` that its tolerance overlaps, which bounds the number of candidates.
    """
    block = 2 * tolerance + 1
    blocks = array_distinct(
        array(
            *(
                floor_div(col(tick_col) + shift, block)
                for shift in (-tolerance, tolerance)
            )
        )
    )
    prefixed_df = right_df.withColumnsRenamed(
        {name: f"other_{name}" for name in (*keys, tick_col)}
    )
    offset = col(f"other_{tick_col}") - col(tick_col)
    join_conditions = [
        *(col(key) == col(f"other_{key}") for key in keys),
        col("block") == floor_div(col(f"other_{tick_col}"), block),
        F.abs(offset) <= tolerance,
    ]
    candidates_df = (
        left_df.withColumn("block", explode(blocks))
        .join(disable_broadcast(prefixed_df), join_conditions, "left")
        .withColumn("offset", offset)
        .drop("block", *(f"other_{name}" for name in (*keys, tick_col)))
    )
    return get_latest_per_key(
        candidates_df, [row_key], [-F.abs("offset"), -col("offset")]
    )

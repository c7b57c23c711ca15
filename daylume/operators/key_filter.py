"""A fixed-size, single-hash Bloom filter for filtering a large table by key without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# 2**20 words of 64 bits. Only non-zero words are stored.
DEFAULT_FILTER_BITS = 1 << 26


def flag_candidate_keys(
    df: DataFrame,
    key: Sequence[Column | str],
    keys_df: DataFrame,
    flag_col: str,
    bits: int = DEFAULT_FILTER_BITS,
) -> DataFrame:
    """Add the boolean column ``flag_col``, true where ``key`` may be in ``keys_df``. The key types must match.

    The broadcast bitmap has at most ``bits / 64`` rows regardless of the number of keys. False positives increase as
    that number approaches ``bits``; there are no false negatives.
    """
    word_index, mask = _word_index_and_mask(keys_df.columns, bits)
    bitmap_df = (
        keys_df.withColumn("_word", word_index)
        .groupBy("_word")
        .agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = _word_index_and_mask(key, bits)
    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bitmap_df), "_word", "left"
    )
    return joined_df.withColumn(
        flag_col, coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    ).drop("_word", "_bits")


def split_by_key_filter(
    df: DataFrame, key: Sequence[Column | str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key definitely is not."""
    flagged_df = flag_candidate_keys(df, key, keys_df, "_listed")
    return flagged_df.filter("_listed").drop("_listed"), flagged_df.filter(
        "NOT _listed"
    ).drop("_listed")


def _word_index_and_mask(
    key: Sequence[Column | str], bits: int
) -> tuple[Column, Column]:
    position = pmod(xxhash64(*key), lit(bits))
    return shiftright(position, 6), call_function(
        "shiftleft", lit(1).cast("long"), (position % 64).cast("int")
    )

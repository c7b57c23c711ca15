"""Sharding by proportional stratified interleaving, so that every shard matches the corpus's source distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, floor, lit

from daylume.llm.corpus import join_full_rows, pack_document, row_key, unpack_document
from daylume.llm.ordering import seeded_uniform, with_total_before
from daylume.llm.sources import aggregate_by_source, join_source_values
from daylume.workspace import materialize


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, carry: Sequence[str] = ()
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index within that shard.

    Rows are shuffled by ``seed`` and ranked within each source. Row r of n has the fractional rank (r + 1/2) / n.
    Sorting all rows by fractional rank interleaves the sources evenly. The result is split into ``num_shards``
    contiguous ranges whose row counts differ by at most one.

    Null is treated as its own source. Ties in fractional rank are broken by source. Duplicate rows each get their own
    slot, regardless of text and id. With fewer rows than shards, some shards are empty. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = row_key("text")
    keyed_df = materialize(
        docs.select(pack_document(carry), col("source").cast("string"), key),
        "shard-rows",
    )
    source_counts = aggregate_by_source(keyed_df, count("*"))
    total_rows = max(1, sum(source_counts.values()))

    shuffled_df = keyed_df.withColumn("lot", seeded_uniform(seed, "row_key"))
    ranked_df = with_total_before(
        shuffled_df, "lot", ["row_key"], ["source"], rank=lit(1)
    )
    fractional_ranks_df = join_source_values(
        ranked_df, list(source_counts.items()), "source_rows long"
    ).select(
        "document",
        "source",
        ((col("rank") + 0.5) / col("source_rows")).alias("fraction"),
    )
    interleaved_df = with_total_before(
        materialize(fractional_ranks_df, "fractions"),
        "fraction",
        ["source"],
        position=lit(1),
    )

    shard = call_function("div", col("position") * num_shards, lit(total_rows))
    shard_start = call_function(
        "div", shard * total_rows + num_shards - 1, lit(num_shards)
    )
    sharded_df = interleaved_df.withColumns(
        {"shard": shard.cast("int"), "slot": col("position") - shard_start}
    )
    return unpack_document(sharded_df, "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    rows_per_file: int = 100_000,
) -> None:
    """Write all rows and columns of ``docs`` as Parquet to new partition directories ``path/shard=S/piece=P``.

    Each piece holds ``rows_per_file`` consecutive slots in order, so no task has to write a whole shard. The
    ``shard``, ``piece`` and ``slot`` columns overwrite input columns with the same names.
    """
    join_key = row_key("text", "source")
    assignments_df = assign_shards(
        docs.select("doc_id", "text", "source", join_key),
        num_shards,
        seed,
        carry=["row_key"],
    )
    pieces_df = assignments_df.withColumn("piece", floor(col("slot") / rows_per_file))
    sharded_df = join_full_rows(docs, pieces_df, join_key, "shard", "piece", "slot")
    sorted_df = sharded_df.repartition("shard", "piece").sortWithinPartitions(
        "shard", "piece", "slot"
    )
    sorted_df.write.partitionBy("shard", "piece").parquet(path)

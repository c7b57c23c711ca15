"""Exact Jaccard similarity self-join of documents on their word shingles, using PartEnum signatures.

1. Deduplicate identical texts.
2. Prefilter with the cheapest signatures. A text that shares too few of them with the corpus cannot have a link.
3. Compute full signatures for the remaining texts. Each drops as many of its most frequent signatures as it can without
   missing a match, which stops boilerplate from generating candidates.
4. Bucket texts by signature, merge overlapping buckets into cells, and verify each cell exactly in tiles of bounded
   size. Links are counted and merged into connected components, but the pairs are never materialized.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from daylume.llm.corpus import (
    join_full_rows,
    pack_document,
    row_key,
    unpack_document,
    text_or_empty,
)
from daylume.llm.partenum import BAND_BITS, PartEnum
from daylume.llm.shingles import shingle_sets
from daylume.llm.tasks import annotate_rows, split_text_batches
from daylume.llm.verification import BLOCK_SHINGLES, SimilarityVerifier
from daylume.operators.evaluation import disable_broadcast
from daylume.operators.key_filter import split_by_key_filter
from daylume.operators.skew import salted_join
from daylume.workspace import materialize

# Two independent 64-bit hashes identify a text.
TEXT_KEY = ["text_hash", "text_check"]


def cluster_similar_documents(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    carry: Sequence[str] = (),
    count_links: bool = True,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning each row with ``n_shingles``, ``component_id``, ``kept`` and ``n_links``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``, compared as exact fractions. No link is missed; shingles are identified by 64-bit hashes.
    ``component_id`` is the minimum id in the row's connected component, and ``kept`` marks the row that supplies it.
    ``n_links`` is the number of other rows directly linked to the row. Counting links compares all distinct texts in a
    near-duplicate group pairwise; with ``count_links=False``, ``n_links`` is omitted and such a group takes linear time.

    A text shorter than ``width`` words is a single shingle. Null and blank texts have no shingles and no links, even to
    each other. Duplicate rows are linked and get the same result. If distinct texts in a component share its minimum
    id, only one of them is kept. Null ids sort last. Empty input returns no rows.
    """
    if width < 1:
        raise ValueError("a shingle has at least one word")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    text_key = [
        xxhash64(lit(seed), text_or_empty()).alias(name)
        for seed, name in enumerate(TEXT_KEY)
    ]
    texts = docs.select(*text_key, text_or_empty().alias("text"))
    rows = materialize(docs.select(pack_document(carry), *text_key), "text-keys")

    doc_id = col("document.doc_id")
    distinct_texts = rows.groupBy(*TEXT_KEY).agg(
        F.min(doc_id).alias("first_id"), count("*").alias("copies")
    )
    isolated = _find_isolated_texts(
        texts, width, PartEnum(exact_threshold, parts=2, subset=1)
    )
    screened = (
        distinct_texts.withColumn("tag", _short_text_hash())
        .join(disable_broadcast(isolated), "tag", "left")
        .drop("tag")
    )
    nodes = materialize(
        screened.withColumn("node", monotonically_increasing_id()), "texts"
    )

    sets = _build_shingle_sets(texts, nodes.filter(col("n_shingles").isNull()), width)
    members = _build_candidate_cells(sets, PartEnum(exact_threshold, parts=3, subset=2))
    verifier = SimilarityVerifier(sets, exact_threshold, block_shingles)
    linked_nodes = (
        verifier.count_links(members)
        if count_links
        else verifier.connect(members).withColumn("links", lit(0))
    )
    clustered = salted_join(
        rows,
        _build_cluster_results(nodes, sets, linked_nodes),
        TEXT_KEY,
        "copies",
        doc_id,
    )

    has_words = col("n_shingles") > 0
    component_id = when(has_words, col("component_id")).otherwise(doc_id)
    result_cols = {
        "component_id": component_id,
        "kept": col("leads") & doc_id.eqNullSafe(component_id),
    }
    if count_links:
        result_cols["n_links"] = when(
            has_words, col("links") + col("copies") - 1
        ).otherwise(0)
    return unpack_document(
        clustered.withColumns(result_cols), "n_shingles", *result_cols
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Remove near duplicates, keeping exactly one row with the minimum id per component and all its columns."""
    key = row_key("text")
    clustered = cluster_similar_documents(
        docs.select("doc_id", "text", key),
        width,
        threshold,
        ["row_key"],
        count_links=False,
    )
    return join_full_rows(
        docs, clustered.filter("kept").select("row_key").distinct(), key
    )


def _short_text_hash() -> Column:
    """Return a truncated text hash that leaves room for a band number in the same 64 bits."""
    return shiftright("text_hash", BAND_BITS)


def _find_isolated_texts(texts: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    """Return the ``tag`` and ``n_shingles`` of texts with too many unshared signatures to have any link.

    This is the only shuffle that scales with total text length, so its rows hold just a signature and its owner.
    Each text emits one extra row, in band 0, with its shingle count. Two such rows for one tag indicate a hash
    collision, and those texts remain candidates.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = shingle_sets(batch["content"].to_pylist(), width)
            tags = batch["tag"].to_numpy() << BAND_BITS
            row_idx, band, signature = scheme.sign_all(sets)
            names = ["signature", "holder", "n_shingles"]
            yield pa.record_batch(
                [signature, tags[row_idx] | band, pa.nulls(len(row_idx), pa.int64())],
                names,
            )
            yield pa.record_batch(
                [batch["text_check"], tags, list(map(len, sets))], names
            )

    def filter_isolated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_stats = zip(
                batch["n_shingles"].to_pylist(), batch["unshared"].to_pylist()
            )
            is_isolated = pa.array(
                [
                    scheme.rules_out(size, dict(unshared))
                    for size, unshared in text_stats
                ],
                pa.bool_(),
            )
            yield batch.filter(is_isolated).drop_columns("unshared")

    size = F.max("n_shingles").alias("n_shingles")
    counts_by_band = map_from_entries(
        collect_list(struct(pmod("holder", 1 << BAND_BITS), "signatures"))
    )
    return (
        texts.select(
            _short_text_hash().alias("tag"),
            "text_check",
            col("text").cast("binary").alias("content"),
        )
        .mapInArrow(compute_signatures, "signature long, holder long, n_shingles long")
        .groupBy("signature")
        .agg(
            F.min("holder").alias("holder"), F.max("holder").alias("other_holder"), size
        )
        .filter(col("holder") == col("other_holder"))
        .groupBy("holder")
        .agg(count("*").alias("signatures"), size)
        .groupBy(shiftright("holder", BAND_BITS).alias("tag"))
        .agg(size, counts_by_band.alias("unshared"))
        .filter(try_element_at("unshared", lit(0)) == 1)
        .mapInArrow(filter_isolated, "tag long, n_shingles long")
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return each candidate's ``node``, ``first_id``, ``n_shingles`` and packed shingle hashes (``content``)."""

    def compute_shingles(contents: list[bytes]) -> list[list]:
        sets = shingle_sets(contents, width)
        return [list(map(len, sets)), [hashes.tobytes() for hashes in sets]]

    prefiltered, _ = split_by_key_filter(
        texts, ["text_hash"], candidates.select("text_hash")
    )
    candidate_texts = prefiltered.dropDuplicates(TEXT_KEY).join(
        disable_broadcast(candidates), TEXT_KEY
    )
    metadata = struct("node", *TEXT_KEY, "first_id", "copies").alias("label")
    sets = annotate_rows(
        candidate_texts, metadata, compute_shingles, "n_shingles long, content binary"
    )
    return materialize(sets.select("label.*", "n_shingles", "content"), "shingle-sets")


def _build_candidate_cells(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``cell``, ``node`` and ``n_shingles`` rows such that any two linked sets share at least one cell.

    Each bucket is keyed by its minimum node id (the pivot), which collapses the many buckets of a near-duplicate group.
    It is then merged into the lowest-keyed bucket that contains its pivot.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_hashes = [
                np.frombuffer(content, np.uint64)
                for content in batch["content"].to_pylist()
            ]
            row_idx, band, signature = scheme.sign_all(shingle_hashes)
            size = batch["n_shingles"].to_numpy()[row_idx]
            _, first_idx, inverse_idx = np.unique(
                row_idx << BAND_BITS | band, return_index=True, return_inverse=True
            )
            min_shared = np.array(
                list(
                    map(
                        scheme.shared,
                        size[first_idx].tolist(),
                        band[first_idx].tolist(),
                    )
                ),
                np.int64,
            )
            columns = [
                batch["node"].take(row_idx),
                size,
                band,
                signature,
                min_shared[inverse_idx],
            ]
            yield pa.record_batch(
                columns, ["node", "n_shingles", "band", "signature", "needed"]
            )

    schema = "node long, n_shingles long, band long, signature long, needed long"
    signatures = sets.select("node", "n_shingles", "content").mapInArrow(
        compute_signatures, schema
    )
    buckets = signatures.groupBy("signature").agg(
        count("*").alias("holders"), F.min("node").alias("pivot")
    )
    buckets = materialize(buckets.filter(col("holders") > 1), "buckets")

    # Linked sets share at least ``needed`` signatures, so dropping the ``needed - 1`` most frequent misses no match.
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("holders"), desc("pivot")
    )
    memberships = materialize(
        salted_join(signatures, buckets, ["signature"], "holders", "node")
        .groupBy("node", "band", "n_shingles", "needed", "holders", "pivot")
        .count()
        .withColumn("so_far", F.sum("count").over(frequency_window))
        .filter(col("so_far") >= col("needed"))
        .select("node", "n_shingles", "pivot"),
        "visits",
    )
    min_pivots = memberships.groupBy(col("node").alias("host")).agg(
        F.min("pivot").alias("home")
    )
    pivot_stats = (
        memberships.groupBy("pivot")
        .count()
        .join(disable_broadcast(min_pivots), col("pivot") == col("host"), "left")
    )
    cells = materialize(
        pivot_stats.select("pivot", "count", least("pivot", "home").alias("cell")),
        "cells",
    )
    return (
        salted_join(memberships, cells, ["pivot"], "count", "node")
        .select("cell", "node", "n_shingles")
        .distinct()
    )


def _build_cluster_results(
    nodes: DataFrame, sets: DataFrame, linked_nodes: DataFrame
) -> DataFrame:
    """Return ``copies``, ``n_shingles``, ``links``, ``component_id`` and ``leads`` for each distinct text.

    ``leads`` marks the representative text of each component.
    """
    clustered = sets.drop("content").join(
        disable_broadcast(linked_nodes), "node", "left"
    )
    clustered = clustered.withColumn("component", coalesce("component", "node"))
    sort_key = struct(col("first_id").isNull().alias("unnamed"), "first_id", *TEXT_KEY)
    representatives = clustered.groupBy("component").agg(
        count("*").alias("texts"), F.min(sort_key).alias("leader")
    )
    joined = salted_join(
        clustered,
        materialize(representatives, "leaders"),
        ["component"],
        "texts",
        "node",
    )

    base_cols = [*TEXT_KEY, "copies", "n_shingles"]
    candidates = joined.select(
        *base_cols, zeroifnull("links"), "leader.first_id", col("leader") == sort_key
    )
    isolated = nodes.filter(col("n_shingles").isNotNull()).select(
        *base_cols, lit(0), "first_id", lit(True)
    )
    return materialize(
        candidates.union(isolated).toDF(*base_cols, "links", "component_id", "leads"),
        "outcomes",
    )

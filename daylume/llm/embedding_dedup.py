"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Vectors are first partitioned into cells, each with a centre and a covering radius. Each cell is split into blocks of
bounded size, and a cover tree is built per block. Two blocks are compared only if their cells' radii allow a link
between them. One task traverses both trees and emits link counts and a spanning forest, so the pairs in a dense
cluster are never materialized.

Radius-based pruning is effective when vectors are clustered or have low intrinsic dimensionality. For uniformly
distributed high-dimensional vectors, no bound separates the cells and the cost is quadratic in the number of vectors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from daylume.llm.corpus import pack_document, unpack_document
from daylume.llm.cover_tree import (
    ANGLE_TOLERANCE,
    CoverTree,
    DualTraversal,
    cosines_to_angles,
    build_tree,
)
from daylume.llm.numeric import enumerate_runs
from daylume.llm.ordering import seeded_uniform
from daylume.llm.tasks import share
from daylume.operators.components import connected_components
from daylume.operators.evaluation import disable_broadcast
from daylume.operators.skew import salted_join
from daylume.workspace import materialize

BLOCK_VECTORS = 8192

# Number of vectors sampled to choose cell centres. The centres affect performance only, never the result.
CENTRE_SAMPLE_SIZE = 4096

# Two independent 64-bit hashes identify a vector.
VECTOR_KEY = ["vector_hash", "vector_check"]


@dataclass(frozen=True)
class _CellLayout:
    """Cell layout for vectors of one dimension. Cell i owns blocks ``[first_block[i], first_block[i + 1])``."""

    centres: np.ndarray
    radii: np.ndarray
    first_block: np.ndarray

    def blocks_near(self, cell: int, threshold: float) -> np.ndarray:
        """Return the ids of blocks that may contain a match for a vector in ``cell``."""
        gaps = (
            cosines_to_angles(self.centres @ self.centres[cell])
            - self.radii
            - self.radii[cell]
        )
        nearby_cells = np.flatnonzero(
            gaps <= cosines_to_angles(threshold) + 3 * ANGLE_TOLERANCE
        )
        cell_idx, block_offset = enumerate_runs(np.diff(self.first_block)[nearby_cells])
        return self.first_block[nearby_cells][cell_idx] + block_offset


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    carry: Sequence[str] = (),
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding``, returning ``n_links``, ``component_id`` and ``kept`` for each.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``. No link is missed.
    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true for rows with that id.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Duplicate rows are linked to each other and get the same result. Null ids sort last.
    Empty input returns no rows.
    """
    if not -1 < threshold <= 1:
        raise ValueError("the threshold must be above -1 and at most 1")
    vector = col("embedding")
    vec_id = col("document.vec_id")
    key = [
        when(_is_finite_nonzero(vector), xxhash64(lit(seed), vector)).alias(name)
        for seed, name in enumerate(VECTOR_KEY)
    ]
    rows = materialize(
        vectors.select(pack_document(carry, "vec_id"), vector, *key), "vectors"
    )
    valid_rows = rows.filter(col("vector_hash").isNotNull())

    distinct_vectors = valid_rows.groupBy(*VECTOR_KEY).agg(
        F.min(vec_id).alias("first_id"),
        F.count("*").alias("copies"),
        first(vector).alias("embedding"),
    )
    centres = _choose_centres(valid_rows, block_vectors)
    nodes = materialize(
        _assign_cells(
            distinct_vectors.withColumn("node", monotonically_increasing_id()), centres
        ),
        "points",
    )
    matches = materialize(
        _traverse_block_pairs(
            _build_block_trees(nodes, centres, threshold, block_vectors), threshold
        ),
        "vector-links",
    )

    link_counts = matches.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    components = connected_components(
        matches.select(col("node").alias("a"), col("root").alias("b"))
    )
    clustered_nodes = materialize(
        nodes.join(disable_broadcast(link_counts), "node", "left")
        .join(disable_broadcast(components), "node", "left")
        .select(
            *VECTOR_KEY,
            "first_id",
            "copies",
            "n_links",
            coalesce("component", "node").alias("component"),
        ),
        "placed-vectors",
    )
    component_stats = clustered_nodes.groupBy("component").agg(
        F.count("*").alias("points"), F.min("first_id").alias("component_id")
    )
    node_results = salted_join(
        clustered_nodes,
        materialize(component_stats, "leaders"),
        ["component"],
        "points",
        "vector_hash",
    )
    clustered_rows = salted_join(
        valid_rows, materialize(node_results, "outcomes"), VECTOR_KEY, "copies", vec_id
    )

    invalid_rows = rows.filter(col("vector_hash").isNull()).select(
        "document", lit(0), vec_id
    )
    result = clustered_rows.select(
        "document", coalesce("n_links", lit(0)).alias("n_links"), "component_id"
    ).union(invalid_rows)
    is_kept = vec_id.eqNullSafe(col("component_id"))
    return unpack_document(
        result.withColumn("kept", is_kept), "n_links", "component_id", "kept"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _normalize_vectors(flat_values: pa.Array, count: int) -> np.ndarray:
    """L2-normalize ``count`` flattened vectors of equal dimension, rescaling first so squaring cannot overflow."""
    vectors = flat_values.cast(pa.float64(), safe=False).to_numpy().reshape(count, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table | pa.RecordBatch, np.ndarray]]:
    """Group rows by ``embedding`` dimension and yield each group with its unit vectors."""
    dims = pc.list_value_length(rows["embedding"])
    for dim in pc.unique(dims):
        group = rows.filter(pc.equal(dims, dim))
        yield group, _normalize_vectors(
            pc.list_flatten(group["embedding"]), group.num_rows
        )


def _choose_centres(valid_rows: DataFrame, block_vectors: int) -> dict[int, np.ndarray]:
    """Choose about one centre per block for each vector dimension, using farthest-point sampling."""
    total = valid_rows.count()
    candidates = valid_rows.filter(
        seeded_uniform(0, "vector_hash") * total < 2 * CENTRE_SAMPLE_SIZE
    ).dropDuplicates(VECTOR_KEY)
    sample = (
        candidates.orderBy("vector_hash")
        .limit(CENTRE_SAMPLE_SIZE)
        .select("embedding")
        .toArrow()
    )
    centres = {}
    for _, points in _group_by_dimension(sample):
        selected = []
        max_similarity = np.full(len(points), -np.inf)
        for _ in range(
            min(
                len(points),
                -(-total * len(points) // (sample.num_rows * block_vectors)),
            )
        ):
            selected.append(points[max_similarity.argmin()])
            max_similarity = np.maximum(max_similarity, points @ selected[-1])
        centres[points.shape[1]] = np.array(selected)
    return centres


def _get_centres(centres: dict[int, np.ndarray], dim: int) -> np.ndarray:
    """Return the centres for ``dim``, falling back to one centre on the first axis if it was not sampled."""
    return centres[dim] if dim in centres else np.eye(1, dim)


def _assign_cells(nodes: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Add each vector's ``length``, the ``cell`` with the nearest centre, and its ``angle`` to that centre."""
    shared_centres = share(nodes.sparkSession, centres)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                for rows, points in _group_by_dimension(batch.slice(start, 1024)):
                    cosines = (
                        points @ _get_centres(shared_centres.value, points.shape[1]).T
                    )
                    new_columns = (
                        np.full(len(points), points.shape[1]),
                        cosines.argmax(axis=1),
                        cosines_to_angles(cosines.max(axis=1)),
                    )
                    yield pa.record_batch(
                        [*rows.columns, *new_columns],
                        [*rows.schema.names, "length", "cell", "angle"],
                    )

    return nodes.mapInArrow(
        assign_batches, f"{nodes.schema.toDDL()}, length long, cell long, angle double"
    )


def _build_block_trees(
    nodes: DataFrame,
    centres: dict[int, np.ndarray],
    threshold: float,
    block_vectors: int,
) -> DataFrame:
    """Return one row per block with its cover tree and ``partners``, the blocks to compare with (including itself)."""
    block_count = ceil(F.count("*") / block_vectors).alias("blocks")
    # Safe to collect: there is at most one cell per sampled vector, plus one per unsampled dimension.
    cell_stats = materialize(
        nodes.groupBy("length", "cell").agg(
            F.max("angle").alias("radius"), block_count
        ),
        "cells",
    )
    shared_layouts = share(
        nodes.sparkSession, _build_cell_layouts(cell_stats.collect(), centres)
    )

    def build_block(key: tuple, rows: pa.Table) -> pa.Table:
        dim, cell, block_offset = (value.as_py() for value in key)
        layout = shared_layouts.value[dim]
        rows = rows.sort_by("node")
        # Tree nodes much wider than the threshold cannot be pruned, so levels start at twice the threshold angle.
        points = _normalize_vectors(pc.list_flatten(rows["embedding"]), rows.num_rows)
        order, levels = build_tree(
            points, 2 * cosines_to_angles(threshold) + ANGLE_TOLERANCE
        )
        rows = rows.take(order).combine_chunks()
        arrays = {
            "partners": layout.blocks_near(cell, threshold),
            "nodes": rows["node"].chunk(0),
            "copies": rows["copies"].chunk(0),
            "levels": levels,
            "components": rows["embedding"].chunk(0).flatten(),
        }
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table({"block": [layout.first_block[cell] + block_offset], **columns})

    partitioned = nodes.join(broadcast(cell_stats), ["length", "cell"]).select(
        "length",
        "cell",
        pmod("vector_check", "blocks").alias("part"),
        "node",
        "copies",
        "embedding",
    )
    array_fields = "partners array<long>, nodes array<long>, copies array<long>, levels array<byte>"
    schema = f"block long, {array_fields}, components {nodes.schema['embedding'].dataType.simpleString()}"
    return partitioned.groupBy("length", "cell", "part").applyInArrow(
        build_block, schema
    )


def _build_cell_layouts(
    cell_stats: Sequence[tuple], centres: dict[int, np.ndarray]
) -> dict[int, _CellLayout]:
    layouts, block_offset = {}, 0
    for dim in sorted({row.length for row in cell_stats}):
        dim_centres = _get_centres(centres, dim)
        radii = np.zeros(len(dim_centres))
        block_counts = np.zeros(len(dim_centres) + 1, np.int64)
        for row in (row for row in cell_stats if row.length == dim):
            radii[row.cell], block_counts[row.cell + 1] = row.radius, row.blocks
        layouts[dim] = _CellLayout(
            dim_centres, radii, block_offset + np.cumsum(block_counts)
        )
        block_offset += block_counts.sum()
    return layouts


def _traverse_block_pairs(trees: DataFrame, threshold: float) -> DataFrame:
    """For each candidate block pair, return every linked ``node`` with its ``links`` count and component ``root``."""

    def traverse_pair(key: tuple, pair: pa.Table) -> pa.Table:
        nodes = pc.list_flatten(pair["nodes"]).to_numpy()
        # Rounding can make the partner relation asymmetric; such blocks are too far apart to have any links.
        if pair.num_rows < len({block.as_py() for block in key}):
            return pa.table(dict.fromkeys(("node", "links", "root"), nodes[:0]))
        cover_trees = [
            CoverTree(
                _normalize_vectors(components.values, len(levels)),
                levels.values.to_numpy(),
                copies.values.to_numpy(),
            )
            for components, levels, copies in zip(
                pair["components"], pair["levels"], pair["copies"]
            )
        ]
        roots = DualTraversal(cover_trees[0], cover_trees[-1], threshold).roots
        link_counts = np.concatenate([tree.links() for tree in cover_trees])
        min_node_ids = nodes.copy()
        np.minimum.at(min_node_ids, roots, nodes)
        return pa.table(
            {"node": nodes, "links": link_counts, "root": min_node_ids[roots]}
        ).filter(link_counts > 0)

    exploded = trees.withColumn("partner", explode("partners"))
    pairs = exploded.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return (
        pairs.drop("partners")
        .groupBy("low", "high")
        .applyInArrow(traverse_pair, "node long, links long, root long")
    )

"""Exact verification of set-similarity join candidates, without materializing the candidate pairs.

Candidates are passed as ``members``: rows of ``cell`` (a candidate bucket), ``node`` and ``n_shingles`` such that any
two similar sets share at least one cell. ``sets`` holds each node's duplicate count in ``copies`` and its packed
features in ``content``. Each cell is hash-partitioned into blocks of bounded size. A task verifies a tile of one or
two blocks and returns its link counts and a spanning forest.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from daylume.llm.numeric import union_sets
from daylume.llm.overlaps import compute_intersection_sizes, find_similar_pairs
from daylume.operators.components import connected_components
from daylume.operators.evaluation import disable_broadcast
from daylume.operators.skew import salted_join
from daylume.workspace import materialize

BLOCK_SHINGLES = 1 << 20

# The load of small sets is rounded up, so that a block holds at most about this many sets.
SETS_PER_BLOCK = 1024


@dataclass(frozen=True)
class SimilarityVerifier:
    """Finds pairs of ``sets`` with similarity >= ``threshold``, in blocks of about ``block_shingles`` features."""

    sets: DataFrame
    threshold: Fraction
    block_shingles: int = BLOCK_SHINGLES

    def count_links(self, members: DataFrame) -> DataFrame:
        """Return each linked ``node`` with its ``component`` and ``links``, the total ``copies`` of its neighbors.

        All blocks in a cell are compared pairwise. A pair that shares several cells is counted only in the one with
        the lowest id.
        """
        members = self._weighed(members)
        sized_df = salted_join(
            members, self._cell_sizes(members), ["cell"], "members", "node"
        )
        node_cells_df = sized_df.groupBy("node").agg(
            collect_list(struct("cell", "blocks")).alias("cells")
        )
        block = _assign_block(col("blocks"))
        tiled_df = node_cells_df.select("*", inline("cells")).select(
            "node",
            _build_tiles(block, sequence(lit(0), col("blocks") - 1)),
            block.alias("block"),
            F.filter("cells.cell", lambda other_cell: other_cell < col("cell")).alias(
                "lesser_cells"
            ),
        )
        edges_df = materialize(self._verify(tiled_df), "set-links")
        link_counts_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        return link_counts_df.join(
            disable_broadcast(connected_components(edges_df)), "node", "left"
        )

    def connect(self, members: DataFrame) -> DataFrame:
        """Return only each ``node``'s ``component``, as in ``connected_components``. Cheaper than ``count_links``.

        A multi-block cell is first partitioned with two different hash seeds, which connects a large cluster of
        near-duplicates in linear time. Only members left outside the cell's largest component are then compared with
        all of its blocks.
        """
        members = self._weighed(members)
        cell_sizes_df = self._cell_sizes(members)
        seeded_tiles = array(
            *(
                array("cell", lit(-seed), _assign_block(col("blocks"), seed))
                for seed in (1, 2)
            )
        )
        tiles = F.slice(seeded_tiles, 1, least("blocks", lit(2)).cast("int")).alias(
            "tiles"
        )
        first_pass_df = salted_join(
            members, cell_sizes_df, ["cell"], "members", "node"
        ).select("node", tiles)
        components_df = connected_components(self._verify(first_pass_df))

        large_cells_df = cell_sizes_df.filter(col("blocks") > 1)
        if large_cells_df.isEmpty():
            return components_df
        labeled_df = salted_join(
            members, large_cells_df, ["cell"], "members", "node"
        ).join(disable_broadcast(components_df), "node", "left")
        component = coalesce("component", "node").alias("component")
        second_pass_df = self._outsider_tiles(
            materialize(
                labeled_df.select("cell", "node", "load", component), "large-cells"
            )
        )
        return connected_components(
            self._verify(second_pass_df).select("a", "b").union(components_df)
        )

    def _weighed(self, members: DataFrame) -> DataFrame:
        """Return the members with their ``load``, the number of block slots that each occupies."""
        num_slots = ceil(col("n_shingles") * SETS_PER_BLOCK / self.block_shingles)
        load = least(num_slots, lit(SETS_PER_BLOCK // 2))
        return materialize(
            members.select("cell", "node", load.alias("load")), "members"
        )

    @staticmethod
    def _cell_sizes(members: DataFrame) -> DataFrame:
        cells_df = members.groupBy("cell").agg(
            count("*").alias("members"), _num_blocks(F.sum("load")).alias("blocks")
        )
        return materialize(cells_df.filter(col("members") > 1), "cell-sizes")

    @staticmethod
    def _outsider_tiles(labeled_df: DataFrame) -> DataFrame:
        """Assign ``tiles`` so that any two members of a cell are compared unless both are in its largest component."""
        component_sizes_df = labeled_df.groupBy("cell", "component").agg(
            count("*").alias("members"), F.sum("load").alias("load")
        )
        cells_df = component_sizes_df.groupBy("cell").agg(
            F.sum("members").alias("members"),
            F.max(struct("load", "component"))["component"].alias("main"),
            _num_blocks(F.max("load")).alias("inner"),
            _num_blocks(F.sum("load") - F.max("load")).alias("outer"),
        )
        num_inner = col("inner")
        num_outer = col("outer")
        in_main_component = col("component") == col("main")
        unresolved_df = materialize(cells_df.filter(num_outer > 0), "unsettled-cells")
        block = when(in_main_component, num_outer + _assign_block(num_inner)).otherwise(
            _assign_block(num_outer)
        )
        other_blocks = array_remove(
            sequence(
                lit(0),
                when(in_main_component, num_outer).otherwise(num_outer + num_inner) - 1,
            ),
            block,
        )
        return salted_join(
            labeled_df, unresolved_df, ["cell"], "members", "node"
        ).select("node", _build_tiles(block, other_blocks))

    def _verify(self, tiled_df: DataFrame) -> DataFrame:
        """For each tile, return every linked node ``a`` with its lowest reachable node ``b`` and its ``links``."""
        threshold = self.threshold
        sets_df = self.sets.select("node", "copies", "n_shingles", "content")
        exploded_df = (
            tiled_df.join(disable_broadcast(sets_df), "node")
            .withColumn("tile", explode("tiles"))
            .drop("tiles")
        )
        schema = "a long, b long, links long"
        return exploded_df.groupBy("tile").applyInArrow(
            lambda tile: verify_tile(tile, threshold), schema
        )


def verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the spanning forest of a tile's sets. Links are counted only if there is a ``lesser_cells`` column."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    features = np.frombuffer(b"".join(tile["content"].to_pylist()), np.uint64)
    left, right = find_similar_pairs(features, tile["n_shingles"].to_numpy(), threshold)
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    union_sets(roots, left, right)
    if len(left) and "lesser_cells" in tile.column_names:
        is_owned = _tile_owns_pairs(tile, left, right)
        copies = tile["copies"].to_numpy()
        np.add.at(link_counts, left[is_owned], copies[right[is_owned]])
        np.add.at(link_counts, right[is_owned], copies[left[is_owned]])
    is_linked = np.bincount(roots)[roots] > 1
    return pa.table(
        {
            "a": nodes[is_linked],
            "b": nodes[roots][is_linked],
            "links": link_counts[is_linked],
        }
    )


def _tile_owns_pairs(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs owned by this tile, so that a pair present in several tiles is counted once."""
    _, low_block, high_block = tile["tile"][0].as_py()
    block = tile["block"].to_numpy()
    lower_cells = tile["lesser_cells"]
    shared_cell_counts = compute_intersection_sizes(
        pc.list_flatten(lower_cells).to_numpy(),
        pc.list_value_length(lower_cells).to_numpy(),
    )
    return ((low_block == high_block) | (block[left] != block[right])) & (
        shared_cell_counts[left, right] == 0
    )


def _num_blocks(load: Column) -> Column:
    return ceil(load / SETS_PER_BLOCK)


def _assign_block(num_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "cell", "node"), num_blocks)


def _build_tiles(block: Column, other_blocks: Column) -> Column:
    """Build the ``tiles`` that pair ``block`` with each of ``other_blocks`` in the same cell."""
    tiles = transform(
        other_blocks,
        lambda other: array("cell", least(block, other), greatest(block, other)),
    )
    return tiles.alias("tiles")

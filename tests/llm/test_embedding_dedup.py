import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daylume.llm import queries
from daylume.llm.cover_tree import (
    RADIUS_HALVINGS,
    CoverTree,
    DualTraversal,
    cosines_to_angles,
    build_tree,
)
from daylume.llm.embedding_dedup import cluster_similar_vectors
from tests.llm.corpora import (
    reference_component_ids,
    sorted_tuples,
    with_clashing_columns,
)
from tests.llm.sql import assert_matches_sql


def embeddings(spark, rows, element_type=pa.float64()):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(element_type))])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_clustered_vectors(seed, count, dimensions):
    """Generate unit vectors in clusters that range from tight to far wider than any threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 8, count)
    spreads = np.array([1e-9, 0.02, 0.1, 0.2, 0.25, 0.3, 1, 5])[cluster_ids, None]
    points = rng.normal(size=(8, dimensions))[cluster_ids] + spreads * rng.normal(
        size=(count, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points, radius):
    order, level = build_tree(points, radius)
    return CoverTree(points[order], level, np.ones(len(points), np.int64))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_cover_tree(make_clustered_vectors(0, 1500, 5), 0.6)
    for depth in range(1, RADIUS_HALVINGS + 2):
        level = tree.levels[depth]
        radius = 0.6 / 2 ** (depth - 1)
        assert set(tree.levels[depth - 1].bounds) <= set(level.bounds)
        assert level.radii.max() <= radius + 1e-5
        for start, stop in zip(tree.children[depth - 1], tree.children[depth - 1][1:]):
            siblings = tree.centres(depth, np.arange(start, stop))
            assert (
                cosines_to_angles(siblings @ siblings.T)[
                    np.triu_indices(stop - start, 1)
                ]
                > radius - 1e-5
            ).all()
    assert list(tree.levels[-1].bounds) == list(range(1501))


@settings(max_examples=60, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    count=st.integers(2, 400),
    dimensions=st.sampled_from([1, 2, 3, 16]),
    threshold=st.sampled_from([-0.5, 0.8, 0.95, 0.999]),
)
def test_dual_traversal_matches_brute_force(seed, count, dimensions, threshold):
    points = make_clustered_vectors(seed, count, dimensions)
    radius = 2 * cosines_to_angles(threshold)
    full_tree, left, right = (
        build_cover_tree(subset, radius)
        for subset in (points, points[::2], points[1::2])
    )

    adjacency = full_tree.points @ full_tree.points.T >= threshold
    roots = DualTraversal(full_tree, full_tree, threshold).roots
    assert list(full_tree.links()) == list(adjacency.sum(axis=1))
    assert dict(enumerate(roots)) == reference_component_ids(
        range(count), np.argwhere(adjacency).tolist()
    )

    adjacency = left.points @ right.points.T >= threshold
    roots = DualTraversal(left, right, threshold).roots
    assert (list(left.links()), list(right.links())) == (
        list(adjacency.sum(axis=1)),
        list(adjacency.sum(axis=0)),
    )
    assert dict(enumerate(roots)) == reference_component_ids(
        range(count), (np.argwhere(adjacency) + [0, len(adjacency)]).tolist()
    )


@pytest.mark.parametrize(("dimensions", "block_vectors"), [(3, 40), (32, 150)])
def test_multi_block_clustering_matches_brute_force(spark, dimensions, block_vectors):
    points = make_clustered_vectors(1, 700, dimensions)
    points = np.concatenate((points, np.repeat(points[:2], 150, axis=0)))
    adjacency = points @ points.T >= 0.95
    component_ids = reference_component_ids(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    vectors = embeddings(
        spark, ((n, point * (n % 2 + 1)) for n, point in enumerate(points))
    ).repartition(3)
    expected = [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]
    assert sorted_tuples(
        cluster_similar_vectors(vectors, block_vectors=block_vectors)
    ) == sorted_tuples(expected)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    cases = [
        *(
            (20 + n, vector, 0, 20 + n, True)
            for n, vector in enumerate(invalid_vectors)
        ),
        (1, [1.0, 1.0], 4, 1, True),
        (1, [1.0, 1.0], 4, 1, True),
        (2, [1e300, 1e300], 4, 1, False),
        (3, [1e-300, 1e-300], 4, 1, False),
        (None, [1.0, 1.1], 4, 1, False),
        (4, [-1.0, -1.0], 0, 4, True),
        (5, [1.0, 1.0, 0.0], 0, 5, True),
        (6, [1.0] * 50_000, 1, 6, True),
        (7, [2.0] * 50_000, 1, 6, False),
    ]
    vectors = with_clashing_columns(embeddings(spark, [case[:2] for case in cases]))
    assert sorted_tuples(cluster_similar_vectors(vectors)) == sorted_tuples(
        (case[0], *case[2:]) for case in cases
    )


def test_empty_table(spark):
    assert cluster_similar_vectors(embeddings(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, archive, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{archive}/documents.parquet")
    vectors = pa.table(
        {
            "vec_id": range(300),
            "embedding": list(make_clustered_vectors(2, 300, 64).astype(np.float32)),
        }
    )
    pq.write_table(vectors, tmp_path / "embeddings.parquet")
    for data_dir in (archive, str(tmp_path)):
        assert_matches_sql(
            queries.embedding_near_dedup(spark, data_dir),
            data_dir,
            queries.EMBEDDING_NEAR_DEDUP_SQL,
        )

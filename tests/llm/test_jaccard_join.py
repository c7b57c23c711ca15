import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daylume.llm import queries
from daylume.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from daylume.llm.numeric import hash_uint64
from daylume.llm.overlaps import find_similar_pairs
from daylume.llm.partenum import PartEnum
from daylume.llm.shingles import shingle_sets
from tests.llm.corpora import (
    make_corpus,
    reference_component_ids,
    random_text,
    sorted_tuples,
    with_clashing_columns,
)
from tests.llm.sql import assert_matches_sql

THRESHOLDS = st.sampled_from(
    [Fraction(3, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
SHAPES = st.sampled_from([(2, 1), (3, 2), (4, 2)])


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (m, n) for (m, a), (n, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Near-duplicates around both thresholds, a transitive chain, mostly-boilerplate texts, and sizes across band boundaries."""
    rng = random.Random(3)
    near_duplicates = [
        apply_random_edits(random_text(size, size), rng.randint(0, 4), rng)
        for size in (12, 34, 66, 130) * 45
    ]
    chain = [
        " ".join(random_text(1, 400).split()[start : start + 100])
        for start in range(0, 200, 4)
    ]
    boilerplate = [
        f"{random_text(2, 60)} {random_text(100 + n, n % 25 + 1)}" for n in range(90)
    ]
    all_texts = (
        near_duplicates
        + chain
        + boilerplate
        + [random_text(500 + n, n) for n in range(40)]
    )
    rng.shuffle(all_texts)
    return all_texts


@given(
    st.lists(st.text("aAbÉé\x00 \t\n\v\x1c ", max_size=40), max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(features.tolist())
        for features in shingle_sets([text.encode() for text in texts], width)
    ]
    unhashed = [shingles(text, width) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in unhashed] for b in unhashed
    ]


@settings(max_examples=400, deadline=None)
@given(THRESHOLDS, SHAPES, st.integers(1, 300), st.floats(0, 1), st.integers(0, 2**32))
def test_sets_at_threshold_share_guaranteed_signature_count(
    threshold, shape, num_common, split_ratio, seed
):
    num_different = int(num_common / threshold) - num_common
    features = hash_uint64(
        np.arange(seed, seed + num_common + num_different, dtype=np.uint64)
    )
    num_left_only = round(split_ratio * num_different)
    smaller, larger = sorted(
        (
            np.sort(features[: num_common + num_left_only]),
            np.sort(features[num_left_only:]),
        ),
        key=len,
    )
    scheme = PartEnum(threshold, *shape)
    band = len(smaller).bit_length()
    assert band in scheme.bands(len(larger))
    assert len(scheme.sign(larger, band)) == scheme.given(len(larger), band)
    shared_signatures = np.intersect1d(
        scheme.sign(smaller, band), scheme.sign(larger, band)
    )
    assert len(shared_signatures) >= max(
        scheme.shared(len(smaller), band), scheme.shared(len(larger), band)
    )


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=60),
    THRESHOLDS,
)
def test_find_similar_pairs_matches_brute_force(sets, threshold):
    features = np.array(
        [feature for feature_set in sets for feature in feature_set], np.uint64
    )
    assert list(
        zip(*find_similar_pairs(features, np.array(list(map(len, sets))), threshold))
    ) == brute_force_similar_pairs(sets, threshold)


@pytest.mark.parametrize(
    ("width", "threshold", "count_links", "block_shingles"),
    [(5, "0.8", True, 1 << 20), (3, "0.9", True, 400), (3, "0.9", False, 400)],
)
def test_degrees_and_components_match_brute_force(
    spark, texts, width, threshold, count_links, block_shingles
):
    sets = [shingles(text, width) for text in texts]
    edges = brute_force_similar_pairs(sets, Fraction(threshold))
    component_ids = reference_component_ids(range(len(sets)), edges)
    degree = Counter(node for edge in edges for node in edge)
    expected = [
        (n, len(sets[n]), component_ids[n], n == component_ids[n], degree[n])[
            : 4 + count_links
        ]
        for n in component_ids
    ]
    docs = make_corpus(spark, enumerate(texts)).repartition(3)
    assert sorted_tuples(
        cluster_similar_documents(
            docs, width, float(threshold), (), count_links, block_shingles
        )
    ) == sorted_tuples(expected)


def test_edge_case_rows_and_inclusive_threshold(spark):
    long_text = random_text(4, 200_000)
    ten_words = "a b c d e f g h i j"
    cases = [
        (1, None, 0, 1, True, 0),
        (2, " \n", 0, 2, True, 0),
        (3, "", 0, 3, True, 0),
        (5, "Only", 1, 4, False, 3),
        (4, "only\t", 1, 4, True, 3),
        (4, "only\t", 1, 4, True, 3),
        (None, "ONLY", 1, 4, False, 3),
        (None, "nameless", 1, None, True, 0),
        (6, "É", 1, 6, True, 0),
        (7, "é", 1, 7, True, 0),
        (8, ten_words, 10, 8, True, 1),
        (9, ten_words[:-2], 9, 8, False, 1),
        (10, ten_words[4:], 8, 10, True, 0),
        (12, long_text, 5000, 11, False, 1),
        (11, f"{long_text} more", 5001, 11, True, 1),
    ]
    docs = with_clashing_columns(make_corpus(spark, [case[:2] for case in cases]))
    assert sorted_tuples(cluster_similar_documents(docs, 1, 0.9)) == sorted_tuples(
        (case[0], *case[2:]) for case in cases
    )


def test_drop_duplicates_keeps_one_row_per_component_and_preserves_schema(spark):
    text = random_text(5, 80)
    rows = [
        (1, text),
        (1, text),
        (1, f"{text} a"),
        (2, f"b {text}"),
        (None, "no id"),
        (None, "NO ID"),
        (3, None),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted_tuples(deduped_df.select("doc_id")) == sorted_tuples(
        [(1,), (None,), (3,)]
    )


def test_empty_table(spark):
    assert cluster_similar_documents(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, archive):
    assert_matches_sql(
        queries.ngram_jaccard_join(spark, archive),
        archive,
        queries.NGRAM_JACCARD_JOIN_SQL,
    )

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from daylume.llm import queries, sources
from daylume.llm.mixing import mix_sources, cycle_weights, compute_source_targets
from daylume.llm.ordering import seeded_uniform, with_total_before
from tests.llm.corpora import (
    make_corpus,
    random_text,
    sorted_tuples,
    with_clashing_columns,
)

WEIGHTS = {"web": 1, "books": 3, "rare": 4, None: 1}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    source_names = (
        ["web"] * 500 + ["books"] * 150 + ["rare"] * 6 + [None] * 90 + ["unlisted"] * 20
    )
    return [
        (n, random_text(n, rng.randint(1, 30)), name)
        for n, name in enumerate(source_names)
    ]


def reference_capped_allocation(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        remaining_budget = budget - sum(capped.values())
        shares = {
            name: Fraction(
                remaining_budget * weights[name],
                sum(weights[other] for other in uncapped),
            )
            for name in uncapped
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if shares[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@given(
    st.lists(st.tuples(st.integers(0, 500), st.integers(1, 9)), max_size=8),
    st.integers(0, 3000),
)
def test_targets_match_reference_capped_allocation(size_weight_pairs, budget):
    sizes, weights = (
        {str(n): pair[field_index] for n, pair in enumerate(size_weight_pairs)}
        for field_index in (0, 1)
    )
    assert compute_source_targets(
        sizes, weights, budget, 3
    ) == reference_capped_allocation(sizes, weights, budget, 3)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        compute_source_targets({"a": 1}, {"a": -1}, 1, 3)


def test_running_totals_match_sequential_prefix_sums(spark):
    rng = random.Random(2)
    rows = [
        (n, rng.choice(["a", "a", "b", None]), rng.randint(0, 50) / 50, n % 7)
        for n in range(900)
    ]
    df = spark.createDataFrame(rows, "id long, kind string, place double, amount long")
    totals, expected = Counter(), []
    for n, kind, _, amount in sorted(rows, key=lambda row: (row[2], row[0])):
        expected.append((n, totals[kind]))
        totals[kind] += amount
    result_df = with_total_before(df, "place", ["id"], ["kind"], before=col("amount"))
    assert sorted_tuples(result_df.select("id", "before")) == sorted_tuples(expected)


def test_draws_follow_weighted_fair_queuing(spark, rows):
    mix = mix_sources(make_corpus(spark, rows), WEIGHTS)
    usage = mix.usage().collect()
    draws = mix.draws.orderBy("position").collect()
    targets = {row.source: row.target for row in usage}
    budget = sum(row.size for row in usage)
    assert [draw.position for draw in draws] == list(range(len(draws)))
    assert [draw.finish for draw in draws] == sorted(draw.finish for draw in draws)

    sampled_sizes, last_epoch = Counter(), Counter()
    for draw in draws:
        sampled_sizes[draw.source] += draw.size
        assert draw.finish == pytest.approx(
            sampled_sizes[draw.source] / targets[draw.source]
        )
        assert draw.epoch >= last_epoch[draw.source]
        last_epoch[draw.source] = draw.epoch
    assert (
        budget - 30 < sampled_sizes.total() == sum(row.taken for row in usage) <= budget
    )
    assert all(
        -30 < sampled_sizes[source] - target < 90 for source, target in targets.items()
    )
    assert all(row.taken == 3 * row.size for row in usage if row.source == "rare")
    assert sampled_sizes["unlisted"] == 0


@pytest.mark.parametrize("budget", [0, 25, 3000])
def test_draws_are_prefix_of_global_sort_by_finish_time(spark, rows, budget):
    mix = mix_sources(
        make_corpus(spark, rows), WEIGHTS | {"unlisted": 1e-6}, budget, max_epochs=1
    )
    queued_sizes, candidates = Counter(), []
    for row in (
        mix.sized.filter("target > 0")
        .orderBy(seeded_uniform(0, lit(0), "row_key"))
        .collect()
    ):
        queued_sizes[row.source] += row.size
        candidates.append(
            (
                queued_sizes[row.source] / row.target,
                row.source or "",
                row.row_no,
                row.size,
            )
        )
    candidates.sort()
    running_totals = accumulate(size for *_, size in candidates)
    expected = [
        row_no
        for (_, _, row_no, _), total in zip(candidates, running_totals)
        if total <= budget
    ]
    assert [draw.row_no for draw in mix.draws.orderBy("position").collect()] == expected


def test_excess_rows_of_large_source_are_pruned_before_sort(spark):
    rows = [(n, "a b", "web" if n < 5000 else "rare") for n in range(5010)]
    with mock.patch(
        "daylume.llm.mixing.with_total_before", wraps=with_total_before
    ) as sort_spy:
        mix = mix_sources(
            make_corpus(spark, rows), {"web": 1, "rare": 1e-9}, budget=100
        )
    assert mix.draws.count() == 50
    assert sort_spy.call_args.args[0].count() < 60


def test_draws_depend_on_seed_not_row_order_or_partitioning(spark, rows):
    baseline = sorted_tuples(mix_sources(make_corpus(spark, rows), WEIGHTS).usage())
    assert (
        sorted_tuples(
            mix_sources(make_corpus(spark, rows[::-1]).repartition(7), WEIGHTS).usage()
        )
        == baseline
    )
    assert (
        sorted_tuples(mix_sources(make_corpus(spark, rows), WEIGHTS, seed=1).usage())
        != baseline
    )


def test_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c\td\ve", None),
        (2, None, "x"),
        (3, " ", "y"),
        (4, long_text, "z"),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    mix = mix_sources(docs, cycle_weights([1]), budget=10**7, max_epochs=2)
    expected = [(1, 2, 4, 8.0, 4, "x")] * 2 + [(None, 3, 3, 6.0, 6, None)]
    expected += [(2, 0, 4, 8.0, 0, "x"), (3, 0, 0, 0.0, 0, "y")]
    assert sorted_tuples(mix.usage()) == sorted_tuples(
        [*expected, (4, 100_000, 100_000, 200_000.0, 200_000, "z")]
    )
    assert mix.documents().dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mix.documents().collect()) == {
        1: 4,
        None: 2,
        4: 2,
    }


def test_finish_time_ties_break_by_source_with_custom_size_column(spark):
    docs = make_corpus(spark, [(1, "one", "b"), (2, "two", "a")])
    usage_df = mix_sources(docs, {"a": 1, "b": 1}, budget=10, size=lit(10)).usage()
    assert sorted_tuples(usage_df.select("doc_id", "taken")) == [(1, 0), (2, 10)]


def test_empty_table(spark):
    mix = mix_sources(make_corpus(spark, []), WEIGHTS)
    assert mix.usage().collect() == mix.documents().collect() == []


def test_rejects_too_many_sources(spark, rows, monkeypatch):
    monkeypatch.setattr(sources, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="more than 4 sources"):
        mix_sources(make_corpus(spark, rows), WEIGHTS)


def test_query_meets_source_targets(spark, archive, sample_docs):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for doc in sample_docs:
        sizes[doc["source"]] += len(doc["text"].encode().split())
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = reference_capped_allocation(sizes, weights, sizes.total(), 3)
    usage = queries.source_mixing(spark, archive).collect()
    assert len(usage) == len(sample_docs)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            float(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source]
        for source, target in targets.items()
    )

from collections import defaultdict

import pytest

from daylume.llm import queries
from daylume.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import (
    make_corpus,
    get_executed_plan,
    sorted_tuples,
    with_clashing_columns,
)
from tests.llm.sql import assert_matches_sql

LONG_TEXT = "x" * 2_000_000
ROWS = [
    (1, "same"),
    (7, "same"),
    (7, "same"),
    (2, "Same"),
    (3, "same "),
    (4, None),
    (5, ""),
    (None, "same"),
    (None, "without an id"),
    (8, LONG_TEXT + "a"),
    (9, LONG_TEXT + "b"),
    (6, LONG_TEXT + "a"),
    (10, "é"),
    (10, "é"),
]


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


@pytest.mark.parametrize("options", [{}, {"prefix_chars": 1, "filter_bits": 1}])
def test_edge_case_rows_match_brute_force(spark, options):
    marked_df = mark_exact_duplicates(
        with_clashing_columns(make_corpus(spark, ROWS)), **options
    )
    assert sorted_tuples(marked_df) == sorted_tuples(brute_force_dedup(ROWS))


def test_skewed_duplicate_group_is_not_split(spark):
    rows = [(n, "copied" if n % 3 else f"text {n}") for n in range(3000)]
    assert sorted_tuples(
        mark_exact_duplicates(make_corpus(spark, rows))
    ) == sorted_tuples(brute_force_dedup(rows))


def test_output_columns_overwrite_passthrough_columns_with_same_name(spark):
    marked_df = mark_exact_duplicates(
        with_clashing_columns(make_corpus(spark, ROWS[:1])),
        carry=["kept", "a.b", "document"],
    )
    expected = {
        "doc_id": 1,
        "a.b": "a.b",
        "document": "document",
        "keep_id": 1,
        "group_size": 1,
        "kept": True,
    }
    assert [row.asDict() for row in marked_df.collect()] == [expected]


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = with_clashing_columns(make_corpus(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert get_executed_plan(deduped_df).count(
        "Exchange hashpartitioning(row_key"
    ) == 2 and "partitioning(cast" not in get_executed_plan(deduped_df)
    assert sorted_tuples(deduped_df.select("doc_id")) == sorted_tuples(
        (n,) for n in (7, 2, 3, 5, None, 8, 9, 10, 10)
    )


def test_empty_table(spark):
    assert mark_exact_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, archive):
    assert_matches_sql(
        queries.exact_dedup(spark, archive), archive, queries.EXACT_DEDUP_SQL
    )

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from daylume.llm import queries
from daylume.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    index_by_id,
    make_corpus,
    sorted_tuples,
    with_clashing_columns,
)

SOURCES = ["web"] * 700 + ["books"] * 140 + ["code"] * 140 + [None] * 21 + ["rare"] * 2
ROWS = [(n, f"text {n}", source) for n, source in enumerate(SOURCES)]
EDGE_CASE_ROWS = [
    (1, "twice", "a"),
    (1, "twice", "a"),
    (None, None, None),
    (2, "", "a"),
    (3, "long " * 300_000, "b"),
]


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sources_are_interleaved_by_fractional_rank(spark):
    assignments = (
        assign_shards(make_corpus(spark, ROWS), 7, carry=["source"])
        .orderBy("shard", "slot")
        .collect()
    )
    assert_shards_balanced_and_contiguous(assignments, 7)
    source_counts = Counter(SOURCES)
    expected = sorted(
        ((rank + 0.5) / n, source or "")
        for source, n in source_counts.items()
        for rank in range(n)
    )
    assert [row.source or "" for row in assignments] == [
        source for _, source in expected
    ]
    shard_source_counts = Counter((row.shard, row.source) for row in assignments)
    assert all(
        abs(shard_source_counts[shard, source] - n / 7) <= 2
        for shard in range(7)
        for source, n in source_counts.items()
    )


def test_assignments_depend_on_seed_not_row_order_or_partitioning(spark):
    baseline = sorted_tuples(assign_shards(make_corpus(spark, ROWS), 7))
    assert (
        sorted_tuples(assign_shards(make_corpus(spark, ROWS[::-1]).repartition(5), 7))
        == baseline
    )
    assert (
        len(
            set(sorted_tuples(assign_shards(make_corpus(spark, ROWS), 7, seed=1)))
            & set(baseline)
        )
        < 30
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_and_fewer_rows_than_shards(spark, rows):
    assignments = assign_shards(
        with_clashing_columns(make_corpus(spark, rows)), 8
    ).collect()
    assert Counter(row.doc_id for row in assignments) == Counter(row[0] for row in rows)
    assert_shards_balanced_and_contiguous(assignments, 8)


def test_shard_files_contain_all_rows_in_slot_order(spark, tmp_path):
    rows = ROWS[::20] + EDGE_CASE_ROWS
    write_shards(
        with_clashing_columns(make_corpus(spark, rows)),
        str(tmp_path / "shards"),
        2,
        rows_per_file=10,
    )
    written_rows = []
    for shard in range(2):
        tables = [
            pq.ParquetFile(path).read()
            for path in sorted(tmp_path.glob(f"shards/shard={shard}/*/*.parquet"))
        ]
        assert [table.num_rows for table in tables] == [10, 10, 8]
        shard_rows = [row for table in tables for row in table.to_pylist()]
        assert [row["slot"] for row in shard_rows] == list(range(28))
        written_rows += [
            (row["doc_id"], row["text"], row["source"]) for row in shard_rows
        ]
    assert sorted_tuples(written_rows) == sorted_tuples(rows)


def test_query_assigns_every_document_to_a_shard(spark, archive, sample_docs):
    rows_by_id = index_by_id(queries.stratified_shards(spark, archive))
    assert_shards_balanced_and_contiguous(list(rows_by_id.values()), 40)
    for doc in sample_docs:
        row = rows_by_id[doc["doc_id"]]
        text_bytes = doc["text"].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert (row.law, row.grown_shard) == ("rows", None)

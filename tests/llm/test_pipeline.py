from collections import Counter

import pytest

import corpus_pipeline
from daylume.workspace import materialize
from tests.llm.corpora import make_corpus, random_text, with_clashing_columns


def test_each_stage_processes_previous_stage_output(spark):
    text = random_text(1, 100)
    rows = [
        (1, text, "web", "en"),
        (2, text, "web", "en"),
        (3, f"{text} more", "web", None),
        (4, "12 34", "web", "en"),
        (5, None, None, None),
        (6, "", "web", "en"),
        (7, random_text(2, 100), "books", "en"),
        (7, random_text(2, 100), "books", "en"),
        (None, random_text(3, 100), None, "en"),
        (8, random_text(4, 100_000), "wiki", "en"),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    expected_ids_by_stage = {
        "language_id": [1, 2, 3, 7, 7, None, 8],
        "exact_dedup": [2, 3, 7, None, 8],
        "ngram_jaccard_join": [2, 7, None, 8],
        "source_mixing": [2, 7, None] * 3,
        "bpe_round_trip": [2, 7, None] * 3,
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == list(expected_ids_by_stage)
    result_df = docs
    for name, stage in corpus_pipeline.STAGES:
        assert result_df.dtypes == docs.dtypes
        result_df = materialize(stage(spark, result_df, "unused"), name)
        assert Counter(
            row.doc_id for row in result_df.select("doc_id").collect()
        ) == Counter(expected_ids_by_stage[name])
    assert all(row.n_tokens == len(row.token_ids) >= 100 for row in result_df.collect())


@pytest.mark.parametrize("count", [0, 60])
def test_end_to_end_run_encodes_documents_from_input_directory(
    spark, tmp_path, sample_docs, count
):
    rows = [
        (doc["doc_id"], doc["text"], doc["source"], doc["lang"])
        for doc in sample_docs[:count]
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    counts_by_id = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    )
    assert counts_by_id.keys() <= {row[0] for row in rows}
    assert (
        len(counts_by_id) >= count // 3 and max(counts_by_id.values(), default=0) <= 3
    )

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from daylume.llm import queries
from daylume.llm.token_counts import (
    PrefixTrie,
    count_tokens,
    pre_tokenize,
    read_piece_scores,
)
from tests.llm.corpora import (
    index_by_id,
    make_corpus,
    get_executed_plan,
    sorted_tuples,
    with_clashing_columns,
)

PIECES = {
    " ": -3.0,
    "a": -2.0,
    "b": -2.5,
    "ab": -3.0,
    " a": -2.25,
    "bab": -4.0,
    " abba": -9.5,
    "bb": -6.0,
}


def segmentations(word):
    """Yield every segmentation of a word into vocabulary pieces."""
    if not word:
        yield []
    for piece in PIECES:
        if word.startswith(piece):
            yield from ([piece, *rest] for rest in segmentations(word[len(piece) :]))


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=9), max_size=10), st.sampled_from([4, 1000]))
def test_counts_match_brute_force_best_segmentation(words, max_nodes):
    trie = PrefixTrie(PIECES, max_nodes)
    for word in words:
        best = max(
            segmentations(f" {word}"),
            key=lambda pieces: (
                sum(map(PIECES.get, pieces)),
                [*map(len, pieces)][::-1],
            ),
        )
        assert trie.terminal_counts[f" {word}".encode()] == len(best)


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(PIECES)
    assert [
        trie.terminal_counts[word] for word in (b" abab", b" abba", b" ab", b" abab")
    ] == [2, 4, 2, 2]
    assert trie.nodes == 1 + len(" abab") + len("ba")


def test_edge_case_rows(spark):
    rows = [
        (1, "a  ab"),
        (1, "a  ab"),
        (None, None),
        (2, ""),
        (3, "a\né"),
        (4, "a " * 200_000),
        (5, "ab" * 50_000),
    ]
    counts_df = count_tokens(with_clashing_columns(make_corpus(spark, rows)), PIECES)
    assert "Exchange" not in get_executed_plan(counts_df)
    expected = [
        (1, 4, 5),
        (1, 4, 5),
        (None, 0, 0),
        (2, 0, 0),
        (3, 4, 4),
        (4, 200_001, 400_000),
        (5, 50_000, 100_000),
    ]
    assert sorted_tuples(counts_df) == sorted_tuples(expected)


def test_empty_table(spark):
    assert count_tokens(make_corpus(spark, []), PIECES).collect() == []


def test_query_matches_reference_unigram_model(
    spark, archive, sample_docs, tokenizer_dir
):
    model_path = str(tokenizer_dir / "piece_bpe_32k.model")
    scores = read_piece_scores(model_path)
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    fallback_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram(
        [("<unk>", 0.0), *fallback_pieces, *scores.items()], 0, byte_fallback=True
    )

    rows_by_id = index_by_id(queries.token_counts(spark, archive))
    for doc in sample_docs:
        expected = sum(
            len(model.tokenize(word.decode()))
            for word in pre_tokenize(doc["text"].encode())
        )
        assert rows_by_id[doc["doc_id"]].n_tokens == expected
    bpe_token_count = sum(
        map(
            len,
            SentencePieceProcessor(model_file=model_path).encode(
                [doc["text"] for doc in sample_docs]
            ),
        )
    )
    assert sum(row.n_tokens for row in rows_by_id.values()) == pytest.approx(
        bpe_token_count, rel=0.05
    )

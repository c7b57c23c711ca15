import json
import struct
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from daylume.llm import bpe, queries
from daylume.llm.bpe import BytePairCodec, Merges, decode_documents, encode_documents
from tests.llm.corpora import (
    index_by_id,
    make_corpus,
    get_executed_plan,
    sorted_tuples,
    with_clashing_columns,
)

# Synthetic inputs that exercise case folding, Unicode normalization, whitespace, contractions and special tokens.
EDGE_CASE_TEXTS = [
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ J\u030c. Élan?! A×. (Word). Straße,",
    "é ́ 각 ≠",
    "a b c\x1cd\x85e​f\x00g",
    "He's  THEY'RE ''ll !'s\n\n\t x \r\n",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|",
    "12345 ½ ٣٤ 🙂👍🏽 漢字",
    "a" * 3000,
    "  ",
]
FRAGMENTS = st.one_of(
    st.text(max_size=12), st.sampled_from([*EDGE_CASE_TEXTS[:6], " ", "\n", " the"])
)
TEXTS = st.lists(FRAGMENTS, max_size=6).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request, tokenizer_dir):
    path = str(tokenizer_dir / request.param)
    return BytePairCodec(path), Tokenizer.from_file(path)


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_merges_apply_by_lowest_rank_then_leftmost():
    merges = Merges([(2, 3, 23), (1, 2, 12), (1, 1, 11), (1, 23, 123)], size=124)
    assert merges.apply([1, 2, 3]) == [123]
    assert merges.apply([1, 1, 1]) == [11, 1]
    assert merges.apply([1, 1, 2, 3]) == [11, 23]
    assert merges.apply([]) == []


@settings(max_examples=500, deadline=None)
@given(text=st.one_of(TEXTS, st.sampled_from(EDGE_CASE_TEXTS)))
def test_encode_and_decode_match_reference_tokenizer(tokenizers, text):
    codec, reference = tokenizers
    ids = reference.encode(text, add_special_tokens=False).ids
    assert codec.encode(text.encode()) == packed(ids)
    assert codec.decode([packed(ids)]) == [
        reference.decode(ids, skip_special_tokens=False)
    ]


def test_full_word_cache_does_not_affect_encoding(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 4)
    path = str(tokenizer_dir / "word_bpe_49k.json")
    text = " ".join(f"Word, {n % 11}x{n % 5}" for n in range(200))
    assert BytePairCodec(path).encode(text.encode()) == packed(
        Tokenizer.from_file(path).encode(text).ids
    )


def test_rejects_unsupported_tokenizer(tokenizer_dir, tmp_path):
    config = json.loads(
        (tokenizer_dir / "word_bpe_49k.json").read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(str(tmp_path / "random.json"))


def test_unpack_ids_rejects_truncated_values():
    assert bpe.unpack_ids([packed([1, 2]), b"", packed([7])]).to_pylist() == [
        [1, 2],
        [],
        [7],
    ]
    # Synthetic case: two truncated values whose lengths add up to one ID must not shift the IDs of other rows.
    with pytest.raises(ValueError, match="four bytes"):
        bpe.unpack_ids([packed([1])[:2], packed([7]), packed([0])[:2]])


def test_decode_rejects_out_of_vocabulary_ids(tokenizer_dir):
    with pytest.raises(IndexError):
        BytePairCodec(str(tokenizer_dir / "word_bpe_49k.json")).decode(
            [packed([50_256])]
        )


def test_edge_case_rows_round_trip_losslessly(spark, tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (20, ""),
        (21, "twice"),
        (21, "twice"),
        (22, "long text. " * 100_000),
    ]
    encoded_df = encode_documents(with_clashing_columns(make_corpus(spark, rows)), path)
    assert "Exchange" not in get_executed_plan(encoded_df)
    for row in encoded_df.collect():
        assert (row.packed_ids, row.n_tokens) == (
            packed(row.token_ids),
            len(row.token_ids),
        )
    with_null_ids_df = encoded_df.withColumn(
        "packed_ids", when(col("doc_id").isNotNull(), col("packed_ids"))
    )
    assert sorted_tuples(decode_documents(with_null_ids_df, path)) == sorted_tuples(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_empty_table(spark, tokenizer_dir):
    assert (
        encode_documents(
            make_corpus(spark, []), str(tokenizer_dir / "word_bpe_49k.json")
        ).collect()
        == []
    )


def test_query_matches_reference_tokenizer(spark, archive, sample_docs, tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    actual_by_id = index_by_id(queries.bpe_round_trip(spark, archive))
    for doc in sample_docs:
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        assert actual_by_id[doc["doc_id"]][1:] == (
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )

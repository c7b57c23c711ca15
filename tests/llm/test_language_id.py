import math
import zlib
from collections import Counter

import numpy as np
import pytest

from daylume.llm import language_id, queries
from daylume.llm.language_id import (
    NgramHashing,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    index_by_id,
    make_corpus,
    get_executed_plan,
    sorted_tuples,
    with_clashing_columns,
)

# Synthetic training sentences.
LABELLED_TEXTS = [
    ("the weather is fine and the sky is clear", "en"),
    ("this is what they thought", "en"),
    ("der himmel ist schön und die sonne scheint", "de"),
    ("오늘 하늘은 맑고 햇빛이 좋다", "ko"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [("no label", None), (None, "xx"), ("1234", "xx")]
    docs = make_corpus(
        spark,
        [
            (n, text, None, lang)
            for n, (text, lang) in enumerate(LABELLED_TEXTS + invalid_examples)
        ],
    )
    return fit_language_model(with_clashing_columns(docs), NgramHashing(bits=20))


def ngrams(text):
    padded = f" {text.lower()} "
    return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]


def reference_naive_bayes(text):
    counts = {lang: Counter() for _, lang in LABELLED_TEXTS}
    for sentence, lang in LABELLED_TEXTS:
        counts[lang].update(ngrams(sentence))
    vocab = set().union(*counts.values())
    likelihoods = {
        lang: sum(label == lang for _, label in LABELLED_TEXTS)
        * math.prod(
            (lang_counts[gram] + 0.1) / (lang_counts.total() + 0.1 * len(vocab))
            for gram in ngrams(text)
            if gram in vocab
        )
        for lang, lang_counts in counts.items()
    }
    best_lang = max(likelihoods, key=likelihoods.get)
    return best_lang, likelihoods[best_lang] / sum(likelihoods.values())


def test_batch_scores_match_reference_naive_bayes(model, monkeypatch):
    monkeypatch.setattr(language_id, "_GATHER_CELLS", 21)
    texts = ["i", "Die Sonne", "d", "is", "하늘", "n", "ζ", "the sun", "e s"]
    assert model.languages == ("de", "en", "ko")
    for text, language, score in zip(
        texts, *model.predict([text.encode() for text in texts])
    ):
        assert (language, pytest.approx(score, abs=1e-5)) == reference_naive_bayes(text)


def test_mixed_text_score_is_dominant_language_fraction(model):
    [language], [score] = model.predict(
        [("the sky is clear " * 400 + "die sonne scheint" * 600).encode()]
    )
    assert (language, score) == ("de", pytest.approx(0.6, abs=0.02))


def test_edge_case_rows(spark, model):
    german_with_english_prefix = (
        "the sky is clear " * 20_000 + "die sonne scheint schön " * 60_000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 %\n"),
        (None, "the sky"),
        (4, "하늘"),
        (4, "하늘"),
        (5, german_with_english_prefix),
    ]
    predictions_df = identify_languages(
        with_clashing_columns(make_corpus(spark, rows)), model
    )
    assert "Exchange" not in get_executed_plan(predictions_df)
    expected = [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (None, "en", 1),
        (4, "ko", 1),
        (4, "ko", 1),
        (5, "de", 1),
    ]
    assert sorted_tuples(
        (doc_id, lang, round(score)) for doc_id, lang, score in predictions_df.collect()
    ) == sorted_tuples(expected)


def test_tie_breaks_alphabetically_with_half_score(spark):
    docs = make_corpus(spark, [(1, "same", None, "b"), (2, "same", None, "a")])
    tied_model = fit_language_model(docs)
    assert sorted_tuples(identify_languages(docs, tied_model)) == [
        (1, "a", 0.5),
        (2, "a", 0.5),
    ]
    assert filter_by_language(docs, tied_model, min_score=0.51).isEmpty()


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = with_clashing_columns(
        make_corpus(
            spark, [(1, "the sky", "s", "fr"), (2, "die sonne"), (3, "42"), (4, None)]
        )
    )
    assert filter_by_language(docs, model).collect() == docs.collect()[:2]
    assert (
        filter_by_language(docs, model, languages=["de"]).collect()
        == docs.collect()[1:2]
    )


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(make_corpus(spark, []))
    docs = make_corpus(spark, [(1, "some text"), (2, "42")])
    assert sorted_tuples(identify_languages(docs, empty_model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert [row.doc_id for row in filter_by_language(docs, empty_model).collect()] == [
        1
    ]
    assert identify_languages(make_corpus(spark, []), empty_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, archive, sample_docs):
    rows_by_id = index_by_id(queries.language_id(spark, archive))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [doc for doc in sample_docs if rows_by_id[doc["doc_id"]].held_out]
    assert (
        np.mean(
            [rows_by_id[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.97
    )


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    rows = [
        (n, "word", None, "secret" if zlib.crc32(str(n).encode()) % 4 == 2 else None)
        for n in range(40)
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in queries.language_id(spark, str(tmp_path)).collect()
    } == {"und"}

"""Tests for PII detection. All names, numbers, addresses and credentials are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from daylume.llm import queries
from daylume.llm.pii import (
    classify_spans,
    detect_pii,
    generate_candidate_spans,
    train_classifier,
)
from daylume.llm.weak_labels import estimate_labels, fit_logistic
from tests.llm.corpora import (
    index_by_id,
    make_corpus,
    get_executed_plan,
    sorted_tuples,
    with_clashing_columns,
)


def digits(span):
    return [int(digit) for digit in re.findall("[0-9]", span)]


def passes_luhn(span):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(span)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span: 14 <= len(digits(span)) <= 19 and passes_luhn(span),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span: 10 <= len(digits(span)) <= 15),
}


def plain_search(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_span_offsets(row, certain):
    return [
        (span.kind, span.start, span.end)
        for span in row.spans
        if span.certain == certain
    ]


def test_rule_based_spans_match_regex_search_on_random_fragments(spark):
    fragments = [
        *"@@..--++  ()\n_%é🙂a10",
        *(
            "a@b.c",
            "x.y",
            "255",
            "256",
            "007",
            "1.2.3",
            "10.0.0.1",
            "4111 1111 1111 1111",
            "+1 (403) 555-0100",
            "٣",
        ),
        "4111-1111-1111-1112",
    ]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)]
    texts.append(" , ".join(texts))
    rows_by_id = index_by_id(detect_pii(make_corpus(spark, enumerate(texts))))
    assert [
        get_span_offsets(rows_by_id[n], certain=True) for n in range(len(texts))
    ] == list(map(plain_search, texts))


def test_classifier_adds_spans_supported_by_labeling_functions(spark):
    cases = {
        "Yesterday, Maria Schneider wrote back.": [("name", "Maria Schneider")],
        "Dear Zorvan Quillith, welcome.": [("name", "Zorvan Quillith")],
        "Please call me at 030 1234567 today.": [("phone", "030 1234567")],
        "Reach us on (403) 555-0142.": [("phone", "(403) 555-0142")],
        "SSN: 123-45-6789": [("ssn", "123-45-6789")],
        "Pay to DE89 3704 0044 0532 0130 00 soon": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "They were born on 04.07.1985 there.": [("birthdate", "04.07.1985")],
        "Send it to 221 Maple Grove Avenue, please.": [
            ("address", "221 Maple Grove Avenue")
        ],
        'password = "x7kq92mfab41"': [("credential", "x7kq92mfab41")],
        "password=changeme": [],
        "They met at Saint John Hospital near Grand Canyon.": [],
        "See order 403-555-0142 of 2019-03-04, and 12 Angry Men.": [],
        "Pay to DE89 3704 0044 0532 0130 01 soon": [],
        "+1 (403) 555-0100": [],
    }
    rows_by_id = index_by_id(detect_pii(make_corpus(spark, enumerate(cases))))
    predicted_spans = {
        text: [
            (kind, text[start:end])
            for kind, start, end in get_span_offsets(rows_by_id[n], False)
        ]
        for n, text in enumerate(cases)
    }
    assert predicted_spans == cases


@pytest.mark.parametrize(
    ("cued_address", "reliability", "names"),
    [("10.1.2.3", 0.99, 1), ("10.1.2.999", 0.5, 0)],
)
def test_labeling_function_is_weighted_by_estimated_accuracy(
    spark, cued_address, reliability, names
):
    rows = [
        (0, "Dear Zorvan Quillith"),
        *((n, f"server {cued_address}") for n in range(1, 200)),
    ]
    candidates = generate_candidate_spans(make_corpus(spark, rows))
    classifier = train_classifier(candidates)
    assert classifier.reliabilities["cue"] == pytest.approx(reliability, abs=0.01)
    assert len(index_by_id(classify_spans(candidates, classifier))[0].spans) == names


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(5)
    accuracies = np.array([0.97, 0.9, 0.82, 0.86])
    true_labels = np.where(rng.random(20_000) < 0.35, 1, -1)[:, None]
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    kind_one_hot = np.ones((len(vote_patterns), 1))
    model = estimate_labels(
        vote_patterns, kind_one_hot, np.full(len(vote_patterns), np.nan), counts
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.rates == pytest.approx([0.35], abs=0.015)
    weights = fit_logistic(
        np.hstack((kind_one_hot, vote_patterns)), model.posteriors, counts
    )
    assert weights[1:] == pytest.approx(
        np.log(model.accuracies / (1 - model.accuracies)), abs=0.01
    )


def test_edge_case_rows_and_long_character_runs(spark):
    repetitive_text = (
        f"{'a' * 300_000} {'7' * 300_000} , {'1 ' * 100_000}, x@{'b.' * 50_000}c"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "1.2.3.4@a.b"),
        (3, "1.2.3.4@a.b"),
        (4, repetitive_text),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(generate_candidate_spans(docs))
    )
    expected_spans = {
        None: [("email", 0, 5)],
        3: [("email", 0, 11), ("ip", 0, 7)],
        4: [("email", repetitive_text.index("x@"), len(repetitive_text))],
    }
    actual = [
        (row.doc_id, get_span_offsets(row, certain=True))
        for row in detect_pii(docs).collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, expected_spans.get(doc_id, [])) for doc_id, _ in rows
    )


def test_empty_table(spark):
    assert detect_pii(make_corpus(spark, [])).collect() == []


def test_query_matches_regex_search_and_does_not_flag_clean_documents(
    spark, archive, sample_docs
):
    rows_by_id = index_by_id(queries.personal_data(spark, archive))
    for doc in sample_docs:
        row, expected = rows_by_id[doc["doc_id"]], plain_search(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans == "" or re.search("[0-9]", doc["text"])

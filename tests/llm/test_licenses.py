import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daylume.llm import licenses, queries
from daylume.llm.alignment import GAP, MATCH, MISMATCH, align
from daylume.llm.license_templates import STANDARD_TEMPLATES, Template
from daylume.llm.licenses import (
    GRAM,
    WINDOW,
    LicenseIndex,
    compute_fingerprints,
    scan_licenses,
)
from tests.llm.corpora import (
    index_by_id,
    make_corpus,
    get_executed_plan,
    random_text,
    sorted_tuples,
    with_clashing_columns,
)

TOKEN_SEQUENCES = st.lists(st.integers(1, 4), max_size=40)
MIT_GRANT = next(
    template.text
    for template in STANDARD_TEMPLATES
    if template.text.startswith("Permission is hereby")
)


@pytest.fixture(scope="module")
def scan():
    index = LicenseIndex(STANDARD_TEMPLATES, min_coverage=0.6)
    return lambda *texts: [
        match
        for matches in index.scan([text.encode() for text in texts])
        for match in matches
    ]


def reference_smith_waterman(a, b):
    scores = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, j in np.ndindex(len(a), len(b)):
        pair_score = MATCH if a[i] == b[j] else MISMATCH
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + pair_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_wide_band_alignment_matches_full_smith_waterman(a, b):
    score, pairs = align(a, b, -12, 12)
    assert score == reference_smith_waterman(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert all(abs(i - j) <= 1 for i, j in align(a, b, -1, 1)[1])


@given(
    TOKEN_SEQUENCES,
    TOKEN_SEQUENCES,
    st.lists(st.integers(1, 4), min_size=GRAM + WINDOW - 1, max_size=30),
)
def test_passage_fingerprints_are_preserved_in_any_context(prefix, suffix, passage):
    positions, hashes = compute_fingerprints(np.array(passage))
    document_fingerprints = compute_fingerprints(np.array(prefix + passage + suffix))
    assert len(positions) > 0 and np.diff(positions).max(initial=0) <= WINDOW
    assert set(zip(positions + len(prefix), hashes)) <= set(zip(*document_fingerprints))


@pytest.mark.parametrize(
    "template", STANDARD_TEMPLATES, ids=lambda template: template.license
)
def test_each_template_matches_only_its_own_license(scan, template):
    license_text = re.sub("[{}]", "", template.text).rstrip("./")
    [match] = scan(
        f"Préface 🙂 {random_text(1, 50)}\n{license_text}\n{random_text(2, 50)}"
    )
    start = len(f"Préface 🙂 {random_text(1, 50)}\n")
    assert match[:4] == (template.license, start, start + len(license_text), 1.0)


def test_edited_license_comment_has_partial_coverage(scan):
    words = MIT_GRANT.upper().split()
    words[20:24], words[50:50], words[70] = [], ["three", "added", "words"], "changed"
    [match] = scan(
        "\n".join(f" * {' '.join(words[i : i + 9])}" for i in range(0, len(words), 9))
    )
    num_words = len(re.findall(r"\w+", MIT_GRANT))
    assert (match.license, match.matched_words, match.coverage) == (
        "MIT",
        num_words - 5,
        (num_words - 5) / num_words,
    )


def test_near_misses_do_not_match(scan):
    assert (
        scan(
            "Licensed under the Acme License.",
            "All tables reserved, and rights of way",
            MIT_GRANT[:150],
        )
        == []
    )
    assert scan("Licensed under the GNU General Public License, version 7") == []
    assert scan("all rights ", "reserved") == []


def test_reports_every_occurrence_of_repeated_notice(scan):
    assert [match.start for match in scan("All rights reserved. " * 50)] == list(
        range(0, 1050, 21)
    )
    assert len(scan(f"{MIT_GRANT}\n" * 20)) == 20
    apache_text = next(
        template.text for template in STANDARD_TEMPLATES if "AS IS" in template.text
    )
    assert [match.coverage for match in scan(f"{apache_text}\n" * 20)] == [1.0] * 20


def test_repetitive_template_matches_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(licenses, "_STRETCH", 100)
    license_text = (
        "you may copy this work and you may share this work and you may sell this work"
    )
    [matches] = LicenseIndex([Template("X", license_text)], 0.9).scan(
        [f"{license_text}. ".encode() * 12]
    )
    assert [(match.start, match.coverage) for match in matches] == [
        (n * (len(license_text) + 2), 1.0) for n in range(12)
    ]


def test_rejects_templates_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="at least 11"):
        LicenseIndex([Template("X", "X licence")], 0.6)


def test_edge_case_rows_and_tied_templates(spark):
    templates = [Template(name, "Free for {any} purpose") for name in ("B", "A")]
    long_text = random_text(3, 300_000) + " "
    rows = [
        (1, None),
        (2, ""),
        (None, "free for any purpose"),
        (3, "."),
        (3, "."),
        (4, long_text + "Free for any use"),
    ]
    result_df = scan_licenses(
        with_clashing_columns(make_corpus(spark, rows)), templates
    )
    assert "Exchange" not in get_executed_plan(result_df)
    matches_by_id = {
        None: [("A", 0, 20, 1.0, 4)],
        4: [("A", len(long_text), len(long_text) + 12, 0.75, 3)],
    }
    expected = [(doc_id, matches_by_id.get(doc_id, [])) for doc_id, _ in rows]
    assert sorted_tuples(
        (row.doc_id, list(map(tuple, row.matches))) for row in result_df.collect()
    ) == sorted_tuples(expected)


def test_empty_table(spark):
    assert scan_licenses(make_corpus(spark, [])).collect() == []


def test_query_matches_regex_search(spark, archive, sample_docs):
    license_by_phrase = {
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the GNU General Public License, version 3": "GPL-3.0",
        "under the MIT License": "MIT",
    }
    rows_by_id = index_by_id(queries.license_scan(spark, archive))
    assert sum(row.n_matches for row in rows_by_id.values()) > 10
    for doc in sample_docs:
        expected = [
            license_by_phrase[phrase]
            for phrase in re.findall("|".join(license_by_phrase), doc["text"])
        ]
        row = rows_by_id[doc["doc_id"]]
        assert [span.split(":")[0] for span in row.spans.split(",") if span] == expected
        assert row.n_matches == len(expected) and row.license in (expected or [None])

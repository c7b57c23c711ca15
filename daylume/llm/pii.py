"""PII detection with weak supervision, using built-in Spark expressions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Spark counts each combination
of kind, votes and features across the corpus. From these counts, expectation-maximization estimates each labeler's
accuracy, and the resulting probabilistic labels train a logistic classifier, which is applied as a column expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from daylume.functions.arrays import array_literal, let
from daylume.llm.corpus import pack_document, unpack_document, text_or_empty
from daylume.llm.pii_kinds import (
    NEGATIVE_CUES,
    PII_KINDS,
    PiiKind,
    build_alternation_pattern,
)
from daylume.llm.weak_labels import estimate_labels, fit_logistic
from daylume.operators.evaluation import compute_once
from daylume.workspace import materialize

LABELERS = ("valid", "shape", "listed", "excluded", "cue", "counter_cue")

# Classifier features besides the kind and votes. Each matches a pattern against the span or the text before or after.
SPAN_FEATURES = {
    "long": ("span", "^.{16}"),
    "spaced": ("span", " "),
    "labelled": ("before", r"[:=] ?[\"']?\z"),
    "starts_line": ("before", r"(?:^|\n)\z"),
    "ends_clause": ("after", r"^(?:\z|[\n.,;\"'])"),
}

# Number of code points before a span that are available to context labelers.
CONTEXT_CHARS = 32

_BLOCK_SIZE = 256


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic classifier with a weight per kind, vote and feature, plus estimated labeler ``reliabilities``."""

    reliabilities: dict[str, float]
    kind_weights: list[float]
    evidence_weights: list[float]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII. This is 1 or 0 for kinds marked ``certain``."""
        terms = zip_with(
            candidate["evidence"],
            array_literal(self.evidence_weights),
            lambda value, weight: value * weight,
        )
        logit = aggregate(
            terms,
            get(array_literal(self.kind_weights), candidate["kind_no"]),
            lambda acc, x: acc + x,
        )
        return coalesce(candidate["known"].cast("double"), 1 / (1 + exp(-logit)))


def detect_pii(
    docs: DataFrame, min_probability: float = 0.5, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each row with its PII ``spans``, sorted by start offset and kind.

    A span has the fields kind, start and end (in code points), probability and ``certain``. Valid email addresses, IP
    addresses, card numbers and international phone numbers are marked certain and always reported. Other candidates
    are reported if a classifier trained on this corpus scores them at least ``min_probability``. Spans of different
    kinds may overlap. Null and empty texts have no spans. Duplicate rows get identical spans, and each counts toward
    training. Empty input returns no rows. The texts are scanned once and never shuffled.
    """
    candidates = materialize(generate_candidate_spans(docs, carry), "candidate-spans")
    return classify_spans(candidates, train_classifier(candidates), min_probability)


def generate_candidate_spans(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return each row as a ``document`` struct, with its ``candidates`` and their labeler votes."""
    prefilter_cols = {
        kind.sign: f"sign_{kind_idx}"
        for kind_idx, kind in enumerate(PII_KINDS)
        if kind.sign
    }
    text = col("text")
    texts = docs.select(pack_document(carry), text_or_empty().alias("text"))
    flagged = compute_once(
        texts, **{name: text.rlike(pattern) for pattern, name in prefilter_cols.items()}
    )
    candidates_by_kind = (
        when(
            col(prefilter_cols[kind.sign]) if kind.sign else lit(True),
            _candidates(text, kind_idx, kind),
        )
        for kind_idx, kind in enumerate(PII_KINDS)
    )
    return flagged.select(
        "document",
        flatten(array_compact(array(*candidates_by_kind))).alias("candidates"),
    )


def train_classifier(candidates: DataFrame) -> SpanClassifier:
    """Train on all candidates. Only distinct feature combinations (up to about 30,000) are collected to the driver."""
    counts_df = (
        candidates.select(inline("candidates"))
        .groupBy("kind_no", "evidence", "known")
        .count()
    )
    rows = sorted(counts_df.collect(), key=lambda row: (row.kind_no, row.evidence))
    kinds = np.eye(len(PII_KINDS))[[row.kind_no for row in rows]]
    evidence = np.array([row.evidence for row in rows], float).reshape(
        -1, len(LABELERS) + len(SPAN_FEATURES)
    )
    known_labels, counts = (
        np.array([row[name] for row in rows], float) for name in ("known", "count")
    )

    labels = estimate_labels(evidence[:, : len(LABELERS)], kinds, known_labels, counts)
    # Labeled examples help estimate labeler accuracy. The classifier only scores unlabeled ones, so fit it on those.
    unlabeled_counts = counts * np.isnan(known_labels)
    weights = fit_logistic(
        np.hstack((kinds, evidence)), labels.posteriors, unlabeled_counts
    ).tolist()
    return SpanClassifier(
        dict(zip(LABELERS, labels.accuracies.tolist())),
        weights[: len(PII_KINDS)],
        weights[len(PII_KINDS) :],
    )


def classify_spans(
    candidates: DataFrame, classifier: SpanClassifier, min_probability: float = 0.5
) -> DataFrame:
    """Score and filter candidate spans with a trained classifier, producing the output of ``detect_pii``."""

    def score_candidate(candidate: Column) -> Column:
        return struct(
            get(
                array_literal([kind.name for kind in PII_KINDS], "array<string>"),
                candidate["kind_no"],
            ).alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            classifier.probability(candidate).alias("probability"),
            candidate["known"].eqNullSafe(True).alias("certain"),
        )

    spans = transform(sort_array("candidates"), score_candidate)
    pii_spans = F.filter(
        spans,
        lambda span: span["certain"]
        | (span["probability"] >= max(min_probability, 1e-300)),
    )
    return unpack_document(candidates.withColumn("spans", pii_spans), "spans")


def _candidates(text: Column, kind_idx: int, kind: PiiKind) -> Column:
    """Return the matches of a kind's pattern with their offsets and evidence, or null if there are none.

    Splitting on the pattern yields the gaps between matches. The gaps provide each match's context and their lengths
    determine its offset, which avoids lookups in the full text.
    """

    def build_candidates(spans: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            span_context = struct(
                get(spans, i).alias("span"),
                right(get(gaps, i), lit(CONTEXT_CHARS)).alias("before"),
                left(get(gaps, i + 1), lit(1)).alias("after"),
            )
            return let(
                span_context,
                lambda context: _build_candidate_struct(context, end, kind_idx, kind),
            )

        lengths = transform(
            spans, lambda span, i: (length(get(gaps, i)) + length(span)).cast("long")
        )
        return transform(_cumulative_sums(lengths), build_candidate)

    def build_if_matched(spans: Column) -> Column:
        return when(
            size(spans) > 0,
            let(split(text, kind.pattern), lambda gaps: build_candidates(spans, gaps)),
        )

    return let(regexp_extract_all(text, lit(kind.pattern), 0), build_if_matched)


def _build_candidate_struct(
    context: Column, end: Column, kind_idx: int, kind: PiiKind
) -> Column:
    def vote(field: str, pattern: str | None, value: int) -> Column:
        return (
            when(context[field].rlike(pattern), value).otherwise(0)
            if pattern
            else lit(0)
        )

    is_valid = kind.valid(context["span"]) if kind.valid else lit(None).cast("boolean")
    votes = {
        "valid": coalesce(2 * is_valid.cast("int") - 1, lit(0)),
        "shape": vote("span", kind.shape, 1),
        "listed": vote("span", kind.listed, 1),
        "excluded": vote("span", kind.excluded, -1),
        "cue": vote("before", kind.cues and _build_preceding_cue_pattern(kind.cues), 1),
        "counter_cue": vote("before", _build_preceding_cue_pattern(NEGATIVE_CUES), -1),
    }
    return struct(
        (end - length(context["span"])).alias("start"),
        lit(kind_idx).alias("kind_no"),
        end.alias("end"),
        (is_valid if kind.certain else lit(None).cast("boolean")).alias("known"),
        array(
            *(votes[name] for name in LABELERS),
            *(vote(*feature, 1) for feature in SPAN_FEATURES.values()),
        ).alias("evidence"),
    )


def _build_preceding_cue_pattern(cues: str) -> str:
    """Build a regex matching text that ends with one of ``cues`` followed by at most two filler words."""
    filler_pattern = build_alternation_pattern("am at el is le me no number on us")
    return rf"(?iu)(?<!\p{{L}}){build_alternation_pattern(cues)}(?: {filler_pattern}){{0,2}}[ .:#=]{{1,4}}\z"


def _cumulative_sums(array_col: Column) -> Column:
    """Return the inclusive prefix sums of an array. Works in blocks because each append copies the array."""

    def last_sum(sums: Column) -> Column:
        return element_at(sums, -1)

    def append_sum(acc: Column, x: Column) -> Column:
        return array_append(acc, last_sum(acc) + x)

    def compute_prefix_sums(values: Column) -> Column:
        def append_block(acc: Column, block_start: Column) -> Column:
            block_sums = aggregate(
                F.slice(values, block_start, _BLOCK_SIZE),
                array(last_sum(acc)),
                append_sum,
            )
            return concat(acc, F.slice(block_sums, 2, _BLOCK_SIZE))

        block_starts = sequence(lit(1), size(values), lit(_BLOCK_SIZE))
        return F.slice(
            aggregate(block_starts, array(lit(0).cast("long")), append_block),
            2,
            size(values),
        )

    return let(array_col, compute_prefix_sums)

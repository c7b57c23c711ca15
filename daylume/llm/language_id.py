"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from daylume.llm.corpus import column, unpack_document, text_or_empty
from daylume.llm.numeric import enumerate_runs
from daylume.llm.tasks import annotate_rows, map_texts, split_text_batches

UNDETERMINED = "und"

# The model stores one weight per language and bucket and is broadcast, so the number of languages is capped.
MAX_LANGUAGES = 400

# Maximum number of model weights gathered at once during scoring.
_GATHER_CELLS = 1 << 19

# Texts are scored in equal-length passages of at most this many characters.
PASSAGE_CHARS = 200

_LETTER = regex.compile(r"\p{L}")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class NgramHashing:
    """Feature hasher that maps all n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 16

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def features(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse count matrix of ``texts`` as each text's start offset and the bucket ids at each position.

        Texts are lower-cased and padded with a space at both ends. The bucket array has one row per n-gram length.
        N-grams that would extend past the end of their text get the sentinel id ``self.buckets``.
        """
        padded = [f" {text.lower()} " for text in texts]
        offsets = np.cumsum([0, *map(len, padded)])
        code_points = np.frombuffer(
            ("".join(padded) + " " * self.longest).encode("utf-32-le"), "<u4"
        )
        hashes = np.zeros(offsets[-1], np.uint32)
        buckets = np.empty((self.longest, offsets[-1]), np.intp)
        for shift, row in enumerate(buckets):
            hashes ^= hashes >> 15
            hashes += code_points[shift : shift + len(hashes)]
            hashes *= _GOLDEN_RATIO
            row[:] = hashes >> (32 - self.bits)
            for from_end in range(1, shift + 1):
                row[np.maximum(offsets[1:] - from_end, offsets[:-1])] = self.buckets
        return offsets[:-1], buckets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_likelihoods`` is a bucket-by-language matrix, with zeros for unseen buckets."""

    hashing: NgramHashing
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: Sequence[bytes]) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each whole UTF-8 text and its mean posterior over the text's passages.

        A whole-text posterior is uninformative: it is close to 1 even if half the text is in another language.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        decoded = [text.decode(errors="replace") for text in texts]
        starts, buckets = self.hashing.features(decoded)
        lengths = np.diff(starts, append=buckets.shape[1])
        n_passages = -(-lengths // PASSAGE_CHARS)
        text_idx, passage_idx = enumerate_runs(n_passages)
        log_probs = self._log_likelihoods(
            starts[text_idx] + passage_idx * lengths[text_idx] // n_passages[text_idx],
            buckets,
        )

        best_lang = (
            np.add.reduceat(log_probs, np.flatnonzero(passage_idx == 0))
            + self.log_priors
        ).argmax(axis=1)
        odds = np.exp(
            log_probs + self.log_priors - log_probs.max(axis=1, keepdims=True)
        )
        scores = (
            np.bincount(
                text_idx,
                odds[np.arange(len(odds)), best_lang[text_idx]] / odds.sum(axis=1),
            )
            / n_passages
        )
        has_letter = [_LETTER.search(text) is not None for text in decoded]
        labels = [
            self.languages[idx] if is_valid else UNDETERMINED
            for idx, is_valid in zip(best_lang, has_letter)
        ]
        return labels, np.where(has_letter, scores, 0.0)

    def _log_likelihoods(self, starts: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Multiply the passages' sparse count matrix by the model weights, in chunks to bound memory use."""
        totals = np.zeros((len(starts), len(self.languages)))
        chunk_size = _GATHER_CELLS // len(self.languages)
        for offset in range(0, buckets.shape[1], chunk_size):
            first = np.searchsorted(starts, offset, "right") - 1
            stop = np.searchsorted(starts, offset + chunk_size)
            weights = sum(
                self.log_likelihoods.take(row[offset : offset + chunk_size], axis=0)
                for row in buckets
            )
            totals[first:stop] += np.add.reduceat(
                weights, np.maximum(starts[first:stop] - offset, 0), dtype=np.float64
            )
        return totals


def fit_language_model(
    labelled: DataFrame, hashing: NgramHashing = NgramHashing(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Duplicate rows are each counted. Each task pre-aggregates its counts before the shuffle. If no row qualifies, the
    model has no languages.
    """
    rows = labelled.select(
        col("lang").cast("string"), text_or_empty().cast("binary").alias("content")
    )
    rows = rows.filter(col("lang").isNotNull())
    if rows.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    partial_counts = rows.mapInArrow(
        lambda batches: _count_ngrams(batches, hashing),
        "lang string, bucket long, n long",
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages, language_idx = np.unique(totals["lang"].to_numpy(), return_inverse=True)
    counts = np.zeros((hashing.buckets + 1, len(languages)))
    counts[totals["bucket"].to_numpy(), language_idx] = totals["n"].to_numpy()
    doc_counts = counts[-1]
    seen_buckets = np.flatnonzero(counts[:-1].any(axis=1))
    smoothed = counts[seen_buckets] + smoothing
    log_likelihoods = np.zeros(counts.shape, np.float32)
    log_likelihoods[seen_buckets] = np.log(smoothed / smoothed.sum(axis=0))
    return LanguageModel(
        hashing,
        tuple(languages),
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each row with ``lang_pred`` and ``score``, the approximate fraction of its text in that language.

    Predictions depend only on the text. Null texts and texts with no letters get ``und`` and 0, as does every text if
    the model has no languages. Ties go to the first language in code point order. Duplicate rows get the same result.
    Empty input returns no rows.
    """
    return map_texts(docs, model.predict, _PREDICTION_SCHEMA, carry)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score`` and is in ``languages``.

    ``languages`` defaults to all of the model's languages. Texts with no letters are always dropped. If the model has
    no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(_LETTER.pattern))
    document = struct(*map(column, docs.columns)).alias("document")
    scored = annotate_rows(docs, document, model.predict, _PREDICTION_SCHEMA)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return unpack_document(
        scored.filter(
            col("lang_pred").isin(sorted(allowed)) & (col("score") >= min_score)
        )
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hashing: NgramHashing
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. The sentinel bucket holds the document count."""
    totals = defaultdict(lambda: np.zeros(hashing.buckets + 1, np.int64))
    for batch in split_text_batches(batches):
        texts_by_language = defaultdict(list)
        for language, content in zip(
            batch["lang"].to_pylist(), batch["content"].to_pylist()
        ):
            if _LETTER.search(text := content.decode(errors="replace")):
                texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            counts = np.bincount(
                hashing.features(texts)[1].ravel(), minlength=hashing.buckets + 1
            )
            counts[-1] = len(texts)
            totals[language] += counts
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.repeat(language, len(nonzero)), nonzero, counts[nonzero]],
            names=["lang", "bucket", "n"],
        )

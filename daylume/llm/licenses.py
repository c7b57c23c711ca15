"""License detection: winnowing fingerprints select candidate regions, and banded alignment verifies them.

Fingerprints follow Schleimer, Wilkerson and Aiken, "Winnowing" (2003). They are computed over the lowercased
alphanumeric characters of a text, so that layout, punctuation and comment markers do not matter.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from daylume.llm.alignment import align
from daylume.llm.license_templates import STANDARD_TEMPLATES, Template
from daylume.llm.numeric import enumerate_runs
from daylume.llm.tasks import map_texts

# The minimum hash in each window of WINDOW consecutive GRAM-grams is a fingerprint, so any common substring of 11
# characters yields a shared fingerprint. Both values must be powers of two.
GRAM, WINDOW = 8, 4

# Hits form one cluster as long as their shifts relative to the template are within this many characters of each other.
MAX_DRIFT = 96

# The alignment band extends this many words beyond the diagonals of the hits. This margin and MAX_DRIFT are both capped
# at half the template length, so that repeated occurrences of a short template are matched separately.
BAND_MARGIN = 6

# Limit the total template size because the index is broadcast.
MAX_TEMPLATE_CHARS = 20_000_000

_WORD = re.compile(r"[^\W_\U00010000-\U0010FFFF]+")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_PREFILTER_BITS = 20

# Chunk size in normalized characters. Only one chunk's hits are held in memory at a time.
_STRETCH = 1 << 18


class Match(NamedTuple):
    """A license match at code points [``start``, ``end``). ``coverage`` is the fraction of template words matched."""

    license: str
    start: int
    end: int
    coverage: float
    matched_words: int


class _TokenizedTemplate(NamedTuple):
    """A template's words, the indices of its required words, and each word's offset in the normalized text."""

    license: str
    words: list[str]
    required: frozenset[int]
    letters_before: np.ndarray


class _Candidate(NamedTuple):
    """A cluster of fingerprint hits, with their positions in the normalized input texts and normalized template."""

    text_no: int
    template: int
    places: np.ndarray
    template_places: np.ndarray


class LicenseIndex:
    """An inverted index from fingerprints to their positions in the license templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        if (
            not templates
            or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
        ):
            raise ValueError(
                f"there must be templates, of at most {MAX_TEMPLATE_CHARS} characters in all"
            )
        self._min_coverage = min_coverage
        self._folded = np.array(
            [ord(c.lower()[0]) if c.isalnum() else 0 for c in map(chr, range(1 << 16))],
            np.uint16,
        )
        self._wordings = [_tokenize_template(template) for template in templates]

        fingerprints = [
            compute_fingerprints(self._letters(template.text)[0])
            for template in templates
        ]
        if not all(len(positions) for positions, _ in fingerprints):
            raise ValueError(
                f"a template needs at least {GRAM + WINDOW - 1} letters or digits"
            )
        counts = np.array([len(positions) for positions, _ in fingerprints])
        positions, hashes = map(np.concatenate, zip(*fingerprints))
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._places = positions[order]
        self._templates = enumerate_runs(counts)[0][order]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes & (len(self._sieve) - 1)] = True
        # Editing a word changes every n-gram overlapping it, so fingerprint coverage can be far below word coverage.
        self._hits_needed = np.maximum(1, counts * min_coverage / 4)
        self._halves = np.array(
            [tokenized.letters_before[-1] // 2 for tokenized in self._wordings]
        )

    def scan(self, contents: Sequence[bytes]) -> list[list[Match]]:
        """Return the matches in each UTF-8 text, sorted by start. Overlaps are resolved by alignment score."""
        texts = [content.decode(errors="replace") for content in contents]
        bounds = np.cumsum([0, *map(len, texts)])
        chars, offsets = self._letters("".join(texts))
        matches = [[] for _ in texts]
        for text_idx, template_idx, positions, template_positions in self._candidates(
            chars, np.searchsorted(offsets, bounds)
        ):
            hits = offsets[positions] - bounds[text_idx]
            matches[text_idx] += self._verify(
                texts[text_idx], self._wordings[template_idx], hits, template_positions
            )
        return [_remove_overlaps(scored_matches) for scored_matches in matches]

    def _letters(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Normalize a text to its lowercased alphanumeric characters, and return them with their original offsets."""
        normalized = self._folded.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        offsets = np.flatnonzero(normalized != 0)
        return normalized[offsets], offsets

    def _candidates(
        self, chars: np.ndarray, bounds: np.ndarray
    ) -> Iterator[_Candidate]:
        """Yield candidates for the texts starting at ``bounds``. Chunks overlap so that every match fits in one."""
        positions, hashes = compute_fingerprints(chars, bounds)
        in_prefilter = self._sieve[hashes & (len(self._sieve) - 1)]
        positions = positions[in_prefilter]
        hashes = hashes[in_prefilter]
        for start in range(0, len(chars), _STRETCH):
            chunk = slice(
                *np.searchsorted(
                    positions, [start, start + _STRETCH + 4 * self._halves.max()]
                )
            )
            yield from self._agreeing_hits(positions[chunk], hashes[chunk], bounds)

    def _agreeing_hits(
        self, positions: np.ndarray, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[_Candidate]:
        """Look up fingerprints, cluster the hits by text, template and shift, and yield clusters with enough hits."""
        first, stop = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        query_idx, entry_offset = enumerate_runs(stop - first)
        positions = positions[query_idx]
        entries = first[query_idx] + entry_offset
        text_idx = np.searchsorted(bounds, positions, "right") - 1
        template_idx = self._templates[entries]
        shift = positions - self._places[entries]

        order = np.lexsort((shift, template_idx, text_idx))
        text_idx = text_idx[order]
        template_idx = template_idx[order]
        shift = shift[order]
        positions = positions[order]
        exceeds_drift = (
            np.diff(shift) > np.minimum(MAX_DRIFT, self._halves)[template_idx[1:]]
        )
        is_boundary = (
            (np.diff(text_idx) != 0) | (np.diff(template_idx) != 0) | exceeds_drift
        )
        starts = np.flatnonzero(np.concatenate(([True], is_boundary))[: len(positions)])
        sizes = np.diff(starts, append=len(positions))
        has_enough_hits = sizes >= self._hits_needed[template_idx[starts]]
        for start, size in zip(starts[has_enough_hits], sizes[has_enough_hits]):
            # Repeated phrases chain hits into one cluster. Split it into overlapping bands narrower than the template.
            shifts = shift[start : start + size]
            half_length = self._halves[template_idx[start]]
            for band_start in range(
                shifts[0], max(shifts[0], shifts[-1] - half_length) + 1, half_length
            ):
                lo, hi = start + np.searchsorted(
                    shifts, [band_start, band_start + 2 * half_length]
                )
                if hi - lo >= self._hits_needed[template_idx[start]]:
                    yield _Candidate(
                        text_idx[lo],
                        template_idx[lo],
                        positions[lo:hi],
                        positions[lo:hi] - shift[lo:hi],
                    )

    def _verify(
        self,
        text: str,
        template: _TokenizedTemplate,
        hits: np.ndarray,
        template_positions: np.ndarray,
    ) -> list[tuple[int, Match]]:
        """Align a template with the words around ``hits``. Return the score and match if coverage is sufficient."""
        radius = 3 * int(template.letters_before[-1]) + MAX_DRIFT
        tokens = list(
            _WORD.finditer(text, max(0, hits.min() - radius), hits.max() + radius)
        )
        words = [token[0].lower() for token in tokens]
        if not {template.words[i] for i in template.required} <= set(words):
            return []
        diagonals = np.searchsorted([token.start() for token in tokens], hits, "right")
        diagonals -= np.searchsorted(
            template.letters_before, template_positions, "right"
        )
        margin = min(BAND_MARGIN, len(template.words) // 2)
        score, pairs = align(
            template.words,
            words,
            int(diagonals.min()) - margin,
            int(diagonals.max()) + margin,
        )
        coverage = len(pairs) / len(template.words)
        if (
            not pairs
            or coverage < self._min_coverage
            or not template.required <= {i for i, _ in pairs}
        ):
            return []
        start = tokens[pairs[0][1]].start()
        end = tokens[pairs[-1][1]].end()
        return [(score, Match(template.license, start, end, coverage, len(pairs)))]


def compute_fingerprints(
    chars: np.ndarray, bounds: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of each window's minimum-hash n-grams, skipping windows that cross ``bounds``."""
    if len(chars) < GRAM + WINDOW - 1:
        return np.empty(0, np.intp), np.empty(0, np.uint32)
    hashes = chars.astype(np.uint32)
    for step in _powers_of_two(GRAM):
        hashes = hashes * _GOLDEN_RATIO
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 15)) * _GOLDEN_RATIO + hashes[
            step:
        ]
    hashes |= 1
    window_min = hashes
    for step in _powers_of_two(WINDOW):
        window_min = np.minimum(window_min[:-step], window_min[step:])
    crossing_idx = np.subtract.outer(
        np.asarray(bounds, np.intp), np.arange(1, GRAM + WINDOW - 1)
    )
    window_min[crossing_idx[(crossing_idx >= 0) & (crossing_idx < len(window_min))]] = 0
    # An n-gram is selected if its hash equals the largest minimum among the windows that contain it.
    max_window_min = np.pad(window_min, WINDOW - 1)
    for step in _powers_of_two(WINDOW):
        max_window_min = np.maximum(max_window_min[:-step], max_window_min[step:])
    positions = np.flatnonzero(hashes == max_window_min)
    return positions, hashes[positions]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_coverage: float = 0.6,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row with its license ``matches``, sorted by start offset.

    A match has the fields license, start and end (in code points), coverage and matched_words. It must align at least
    ``min_coverage`` of a template's words, including all required words. Overlaps are resolved by highest score, then
    highest coverage, then license name. Null and empty texts have no matches, duplicate rows get identical matches,
    and empty input returns no rows. No shuffle is required.
    """
    index = LicenseIndex(templates, min_coverage)
    schema = "matches array<struct<license string, start long, end long, coverage double, matched_words long>>"
    return map_texts(docs, lambda texts: [index.scan(texts)], schema, carry)


def _powers_of_two(width: int) -> list[int]:
    return [1 << power for power in range(width.bit_length() - 1)]


def _tokenize_template(template: Template) -> _TokenizedTemplate:
    words, required = [], set()
    for i, segment in enumerate(re.split("[{}]", template.text)):
        segment_words = [word.lower() for word in _WORD.findall(segment)]
        if i % 2:
            required.update(range(len(words), len(words) + len(segment_words)))
        words += segment_words
    return _TokenizedTemplate(
        template.license, words, frozenset(required), np.cumsum([0, *map(len, words)])
    )


def _remove_overlaps(scored_matches: Sequence[tuple[int, Match]]) -> list[Match]:
    selected: list[Match] = []
    for _, match in sorted(
        scored_matches, key=lambda item: (-item[0], -item[1].coverage, item[1])
    ):
        insert_idx = bisect_right(selected, match.start, key=lambda other: other.end)
        if insert_idx == bisect_left(
            selected, match.end, key=lambda other: other.start
        ):
            selected.insert(insert_idx, match)
    return selected

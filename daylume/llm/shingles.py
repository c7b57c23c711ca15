"""Word shingle sets, with each shingle represented as a 64-bit hash."""

from collections.abc import Sequence

import numpy as np

from daylume.llm.numeric import GOLDEN_GAMMA, enumerate_runs, hash_uint64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width`` words yields a
    single shingle of all its words, and a text with no words yields none.
    """
    word_hashes, word_offsets = _hash_words(b" ".join([b"", *texts, b" " * 8]).lower())
    text_bounds = np.searchsorted(
        word_offsets, np.cumsum([0, *(len(text) + 1 for text in texts)])
    ).tolist()
    ngram_hashes = _hash_ngrams(word_hashes, width)
    sets = []
    for start, stop in zip(text_bounds, text_bounds[1:]):
        if stop - start >= width:
            sorted_hashes = np.sort(ngram_hashes[start : stop - width + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]
            )
        else:
            sets.append(_hash_ngrams(word_hashes[start:stop], max(1, stop - start)))
    return sets


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and byte offset. ``text`` must start with a space and end with at least eight spaces."""
    byte_values = np.frombuffer(text, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    word_idx, chunk_idx = enumerate_runs((lengths + 7) // 8)
    uint64_windows = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    remaining_bytes = lengths[word_idx] - 8 * chunk_idx
    chunks = (
        uint64_windows[starts[word_idx] + 8 * chunk_idx]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes = hash_uint64(hash_uint64(chunks) + remaining_bytes.view(np.uint64))
    return np.add.reduceat(hashes, np.flatnonzero(chunk_idx == 0)), starts


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[offset : offset + len(hashes)]
    return hash_uint64(hashes)

"""Token counting for a unigram tokenizer, using Viterbi segmentation memoized in a trie of pre-tokens."""

import math
from array import array
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from daylume.llm.memo import WordCache
from daylume.llm.tasks import map_texts

# Per-worker limits on trie nodes and cached terminal counts. Each entry takes about 100 bytes.
MAX_TRIE_NODES = 340_000
MAX_TERMINALS = 690_000

# Log-probability penalty (natural log) for an out-of-vocabulary byte, relative to the rarest piece.
FALLBACK_PENALTY = 10.0

# SentencePiece encodes a space as this character.
WORD_BOUNDARY_MARKER = "▁"


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Read each piece's log-probability from a SentencePiece model, replacing word boundary markers with spaces.

    Unigram models store log-probabilities directly. BPE models store negated integer ranks, which are converted to
    probabilities using Zipf's law. Token counts then reflect the most likely segmentation into that model's pieces,
    which is close to, but not the same as, the segmentation produced by its merges.
    """
    model = SentencePieceProcessor(model_file=model_path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in reserved_checks)
    ]
    scores = {
        model.id_to_piece(i).replace(WORD_BOUNDARY_MARKER, " "): model.get_score(i)
        for i in piece_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def pre_tokenize(text: bytes) -> list[bytes]:
    """Prepend a space to non-empty text, then split before every space and around every line feed."""
    if not text:
        return []
    # The byte 0xFF never occurs in UTF-8, so it is safe to use as a delimiter.
    return (
        (b" " + text)
        .replace(b" ", b"\xff ")
        .replace(b"\n", b"\xff\n\xff")
        .split(b"\xff")
    )


class PrefixTrie:
    """Byte-level trie of pre-tokens. ``terminal_counts`` maps a pre-token to its token count, inserting it on a miss.

    Each node represents a prefix and stores the forward score and token count of its best segmentation. These depend
    only on the node's ancestors, so they are computed once for all pre-tokens that share the prefix. The trie is reset
    when full, which does not affect the counts.
    """

    def __init__(
        self, piece_scores: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES
    ):
        fallback_score = min(piece_scores.values(), default=0.0) - FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)} | {
            p.encode(): s for p, s in piece_scores.items()
        }
        # Include piece suffixes too, so that the search for longer pieces can stop at the first miss.
        self._endings = {
            piece[start:]: -math.inf
            for piece in pieces
            for start in range(1, len(piece))
        } | pieces
        self._max_nodes = max_nodes
        self.terminal_counts = WordCache(self._insert, MAX_TERMINALS)
        self._start_afresh()

    @property
    def nodes(self) -> int:
        return len(self._scores)

    def _insert(self, pre_token: bytes) -> int:
        if self.nodes > self._max_nodes:
            self._start_afresh()
        children, path, node = self._children, [0], 0
        for byte in pre_token:
            edge = node << 8 | byte
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pre_token, path)
            path.append(node)
        return self._counts[node]

    def _add_node(self, pre_token: bytes, path: list[int]) -> int:
        """Add and score the node that extends the last prefix in ``path`` by one byte, and return its index."""
        scores = self._scores
        suffix_scores = self._endings
        end = len(path)
        best_score, best_node = -math.inf, 0
        for start in range(end - 1, -1, -1):
            piece_score = suffix_scores.get(pre_token[start:end])
            if piece_score is None:
                break
            score = scores[path[start]] + piece_score
            if score >= best_score:
                best_score, best_node = score, path[start]
        scores.append(best_score)
        self._counts.append(self._counts[best_node] + 1)
        return len(scores) - 1

    def _start_afresh(self) -> None:
        self._children, self._scores, self._counts = (
            {},
            array("d", [0.0]),
            array("q", [0]),
        )


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], carry: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``n_tokens``, based on the most likely segmentation of its pre-tokens, and its ``n_bytes``.

    An out-of-vocabulary byte counts as one token. Ties between segmentations go to the one with the longer last piece.
    Text is not normalized. Null and empty texts have no tokens, duplicates get the same count, and empty input returns
    no rows. No shuffle is needed: each worker keeps a trie of the pre-tokens it has seen.
    """
    trie = PrefixTrie(piece_scores)

    def annotate(texts: list[bytes]) -> list[list[int]]:
        get_token_count = trie.terminal_counts.__getitem__
        return [
            [sum(map(get_token_count, pre_tokenize(text))) for text in texts],
            list(map(len, texts)),
        ]

    return map_texts(docs, annotate, "n_tokens long, n_bytes long", carry)

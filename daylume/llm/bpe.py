"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file."""

import json
import re
import struct
from collections import defaultdict
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from daylume.llm.memo import WordCache
from daylume.llm.tasks import map_texts

# Maximum number of words in each worker's token id cache. An entry takes about 150 bytes.
REMEMBERED_WORDS = 690_000

_REMOVED_TOKEN = -1
_WORD_END = re.compile(rb"(?<=[!-~])(?= )")

# Lowercase Latin-1 letters, a pattern for UTF-8 words made of them, and common trailing punctuation.
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(rb"(?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])++")
_PUNCTUATION = b".,:;!?"


class Merges:
    """BPE merge rules for a vocabulary of ``size`` ids, given as (left id, right id, merged id) in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        self._results = [merged for _, _, merged in merges]
        ranks_by_left = defaultdict(dict)
        for rank, (left, right, _) in enumerate(merges):
            ranks_by_left[left][right] = rank
        # The extra last entry is the one that _REMOVED_TOKEN (-1) indexes.
        self._ranks = [
            ranks_by_left.get(left, ranks_by_left[_REMOVED_TOKEN])
            for left in range(size + 1)
        ]

    def apply(self, word: Sequence[int]) -> list[int]:
        """Merge adjacent symbols until no rule applies, lowest rank first and leftmost first on ties.

        Symbols form a doubly linked list. Candidate merges are kept in a priority queue, with rank and position encoded
        in one integer. Stale entries are skipped, so a word of n symbols takes O(n log n).
        """
        ranks, length = self._ranks, len(word)
        # The trailing sentinel terminates both ends of the list, since index -1 also refers to it.
        symbols = [*word, _REMOVED_TOKEN]
        next_index = list(range(1, length + 2))
        prev_index = list(range(-1, length))
        queue = [
            rank * length + left
            for left in range(length - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(queue)
        while queue:
            rank, left = divmod(heappop(queue), length)
            right = next_index[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merged = self._results[rank]
            before = prev_index[left]
            after = next_index[right]
            symbols[left], symbols[right] = merged, _REMOVED_TOKEN
            next_index[left], prev_index[after] = after, left
            if (rank := ranks[symbols[before]].get(merged)) is not None:
                heappush(queue, rank * length + before)
            if (rank := ranks[merged].get(symbols[after])) is not None:
                heappush(queue, rank * length + left)
        return [symbol for symbol in symbols if symbol != _REMOVED_TOKEN]


class _StemCache(WordCache):
    """Word cache for tokenizers that lowercase and split off punctuation: "Word," is looked up as "word" and ","."""

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION).lower()
        if stem != word and (stem.isalpha() or _PLAIN_WORD.fullmatch(stem)):
            return self[stem] + self[word[len(stem) :]]
        return WordCache.__missing__(self, word)


class BytePairCodec:
    """Encodes UTF-8 text as packed token ids (little-endian unsigned 32-bit integers) and decodes them.

    Normalisation and pre-tokenisation are delegated to the ``tokenizers`` package because they depend on its Unicode
    tables. Neither step may look across word boundaries. Merging and decoding are implemented here.
    """

    def __init__(self, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        model = config["model"]
        _validate_tokenizer(config)
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._drops_space = not self._pre_tokens(" \t\n\v\f\r")

        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = Merges(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
            max(vocab.values()) + 1,
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_tokens_regex = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({added_tokens_regex or '(?!)'})")

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        # If the file defines no decoder, decoding joins the raw token strings with spaces.
        self._separator = b"" if config["decoder"] else b" "
        self._strings = pa.array(
            _tokens_to_bytes(tokens) if config["decoder"] else tokens, pa.binary()
        )

        # Fast path: most words are plain and can skip normalisation and pre-tokenisation if the probe splits as usual.
        self._alphabet = _build_byte_alphabet()
        probe = f"A{_LOWERCASE_LETTERS}{_PUNCTUATION.decode()}"
        self._is_usual = self._pre_tokens(probe) == [
            self._spell(f"a{_LOWERCASE_LETTERS}".encode()),
            self._spell(_PUNCTUATION),
        ]
        self._is_usual &= not any(
            re.fullmatch(rf"[\w{_PUNCTUATION.decode()}]+", token)
            for token in self._added
        )
        self._words = (_StemCache if self._is_usual else WordCache)(
            self._encode_word, REMEMBERED_WORDS
        )

    def encode(self, text: bytes) -> bytes:
        """Encode a text as packed ids. Added tokens found in the text map to their ids; none are inserted."""
        words = text.split() if self._drops_space else _WORD_END.split(text)
        return b"".join(map(self._words.__getitem__, words))

    def decode(self, packed_ids: Sequence[bytes]) -> list[str]:
        """Decode each sequence of packed ids by concatenating its token strings."""
        ids = unpack_ids(packed_ids)
        tokens = pa.ListArray.from_arrays(ids.offsets, self._strings.take(ids.values))
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(tokens, self._separator).to_pylist()
        ]

    def _pre_tokens(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            pre_token
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _spell(self, word: bytes) -> str:
        return (
            word.decode()
            if word.isascii()
            else word.decode("latin-1").translate(self._alphabet)
        )

    def _encode_word(self, word: bytes) -> bytes:
        if self._is_usual and _PLAIN_WORD.fullmatch(word):
            return self._encode_pre_token(self._spell(word))
        packed_ids = []
        for part in self._added_pattern.split(word.decode(errors="replace")):
            if part in self._added:
                packed_ids.append(struct.pack("<I", self._added[part]))
            else:
                packed_ids += map(self._encode_pre_token, self._pre_tokens(part))
        return b"".join(packed_ids)

    def _encode_pre_token(self, pre_token: str) -> bytes:
        symbols = [
            *map(self._ids.get, pre_token[:-1]),
            self._ids.get(pre_token[-1] + self._word_end),
        ]
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        ids = self._merges.apply(symbols)
        return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed_ids: Sequence[bytes]) -> pa.ListArray:
    """Unpack ids into lists of integers. A truncated id raises an error, since it would misalign the later ones."""
    offsets, remainders = np.divmod(np.cumsum([0, *map(len, packed_ids)]), 4)
    if remainders.any():
        raise ValueError("packed ids must have four bytes for each id")
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed_ids), "<i4")
    )


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    carry: Sequence[str] = (),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each row into ``n_tokens``, ``token_ids`` and ``packed_ids`` (the ids as bytes for a token file).

    With ``round_trip``, the ids are also decoded into ``decoded``. Null and empty texts have no tokens and decode to
    an empty string. Rows are encoded independently and in full, so duplicates get the same ids and empty input
    produces no rows.
    """
    codec = BytePairCodec(tokenizer_path)

    def encode_batch(texts: list[bytes]) -> list:
        packed_ids = [codec.encode(text) for text in texts]
        columns = [
            [len(ids) // 4 for ids in packed_ids],
            unpack_ids(packed_ids),
            packed_ids,
        ]
        return [*columns, codec.decode(packed_ids)] if round_trip else columns

    schema = "n_tokens long, token_ids array<int>, packed_ids binary"
    return map_texts(
        docs_df,
        encode_batch,
        f"{schema}, decoded string" if round_trip else schema,
        carry,
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Decode each row's ``packed_ids`` into the ``decoded`` column. Null ids decode to an empty string.

    A truncated or out-of-vocabulary id raises an error: the data is corrupt or came from a different tokenizer.
    """
    codec = BytePairCodec(tokenizer_path)
    packed_ids_col = coalesce("packed_ids", lit(b""))
    return map_texts(
        encoded_df,
        lambda packed_ids: [codec.decode(packed_ids)],
        "decoded string",
        carry,
        packed_ids_col,
    )


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    pre_tokenizer = config["pre_tokenizer"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "unk_token",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        o
        for o in ("single_word", "lstrip", "rstrip")
        if any(t[o] for t in config["added_tokens"])
    ]
    if any(re.search(r"\s", token["content"]) for token in config["added_tokens"]):
        unsupported.append("added tokens with white space")
    if model.get("type", "BPE") != "BPE":
        unsupported.append(f"the model {model['type']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if not pre_tokenizer or pre_tokenizer.get("add_prefix_space"):
        unsupported.append("pre-tokenising other than word by word")
    if unsupported:
        raise ValueError(
            f"this tokenizer needs what is not supported: {', '.join(unsupported)}"
        )


def _build_byte_alphabet() -> dict[int, str]:
    """Build the byte-level alphabet: visible Latin-1 bytes map to themselves, the rest in order from U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {byte: chr(byte) for byte in visible_bytes} | {
        byte: chr(0x100 + i) for i, byte in enumerate(remapped_bytes)
    }


def _tokens_to_bytes(tokens: Sequence[str]) -> list[bytes]:
    char_to_byte = {char: byte for byte, char in _build_byte_alphabet().items()}
    return [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]

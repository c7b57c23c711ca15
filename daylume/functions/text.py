"""String helpers with strict rules: whitespace is only space, tab, CR and LF, and lines end at LF or CRLF."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    get,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    substring,
    substring_index,
    when,
)

WHITE_SPACE = " \t\r\n"
BYTE_ORDER_MARK = "\ufeff"
_REPLACEMENT_CHARACTER = "\ufffd"

# Regex fragments: any whitespace, whitespace within one line, and the end of a line or of the input.
SPACES = r"[ \t\r\n]*+"
BLANKS = r"[ \t\r]*+"
LINE_END = r"(?![^\n])"

_WORD = r"[^ \t\r\n]++"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a Java regular expression."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def trim(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def lines(text: Column) -> Column:
    """Split a string into lines, dropping the line terminators."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def words(text: Column) -> Column:
    """Split a string into whitespace-separated tokens."""
    return regexp_extract_all(text, lit(_WORD), 0)


def first_word(text: Column) -> Column:
    """Return the first token, such as the number in ``-10.1 °C``, or an empty string if there is none."""
    return regexp_extract(text, _WORD, 0)


def piece(text: Column, separator: str, index: int) -> Column:
    """Split on ``separator`` and return the part at the zero-based ``index``, or null if it is out of range."""
    return get(split(text, re.escape(separator)), index)


def drop_last(text: Column, count: int) -> Column:
    """Remove the last ``count`` characters. Returns an empty string if the input is shorter than that."""
    return substring(text, 1, length(text) - count)


def folder_of(path: Column) -> Column:
    """Return the parent directory of a path, or an empty string if the path has no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def file_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def decode_utf8(content: Column, drop_undecodable: bool = False) -> Column:
    """Decode bytes as UTF-8. Invalid bytes are replaced with U+FFFD, or dropped if ``drop_undecodable`` is set."""
    text = content.cast("string")
    if not drop_undecodable:
        return make_valid_utf8(text)
    # Escape any U+FFFD already in the input, so that only those substituted for invalid bytes are removed.
    escaped = _replace(_replace(text, "\0", "\0a"), _REPLACEMENT_CHARACTER, "\0b")
    cleaned = _replace(make_valid_utf8(escaped), _REPLACEMENT_CHARACTER, "")
    restored = _replace(_replace(cleaned, "\0b", _REPLACEMENT_CHARACTER), "\0a", "\0")
    return when(is_valid_utf8(text), text).otherwise(restored)


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))

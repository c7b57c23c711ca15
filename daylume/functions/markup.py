"""Extract spans and table cells from captured HTML pages."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from daylume.functions.arrays import let
from daylume.functions.text import trim

_ATTRIBUTE = r"""\s*+[^\s=<>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_TAG_END = r"""(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_HIDDEN_MARKUP = r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*+>)"


def strip_hidden_markup(html: Column) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for tags."""
    return regexp_replace(html, _HIDDEN_MARKUP, "")


def span_text(html: Column, css_class: str) -> Column:
    """Extract the text of the first span with the exact class ``css_class``, or an empty string if there is none."""
    escaped = re.escape(css_class)
    quoted_pattern = "|".join(
        rf"{quote}(?:[^{quote}]*\s)?{escaped}(?:\s[^{quote}]*+)?{quote}"
        for quote in "\"'"
    )
    opening_tag = _opening_tag("span", "class", f"{quoted_pattern}|{escaped}")
    return _strip_tags(
        regexp_extract(html, rf"(?s){opening_tag}(.*?)</(?i:span)\s*+>", 2)
    )


def table_body(html: Column, element_id: str) -> Column:
    """Extract the inner HTML of the first ``tbody`` inside the given element, or null if missing or truncated."""
    escaped = re.escape(element_id)
    opening_tag = _opening_tag(
        r"[a-z][a-z\d]*+", "id", f"\"{escaped}\"|'{escaped}'|{escaped}"
    )
    closing_tag = "/(?:tbody|table)"
    pattern = rf"(?s){opening_tag}(.*?)<(?i:tbody){_TAG_END}({_text_before(closing_tag)})<(?i:{closing_tag}){_TAG_END}"

    def extract_nested_body(matched: Column) -> Column:
        tag_pattern = concat(
            lit("(?i)<(/?)"), regexp_extract(matched, r"\A<(\w+)", 1), lit(r"[\s>]")
        )
        slashes = regexp_extract_all(regexp_extract(matched, pattern, 2), tag_pattern)
        depth = aggregate(
            slashes,
            lit(1),
            lambda acc, slash: when(acc > 0, acc + 1 - 2 * length(slash)).otherwise(0),
        )
        return when(
            (length(matched) > 0) & (depth > 0), regexp_extract(matched, pattern, 3)
        )

    return let(regexp_extract(html, pattern, 0), extract_nested_body)


def table_rows(body: Column) -> Column:
    """Extract the inner HTML of each row in a table body."""
    return regexp_extract_all(body, lit(rf"<(?i:tr){_TAG_END}({_text_before('/?tr')})"))


def row_cells(row: Column) -> Column:
    """Extract the trimmed text of each cell in a table row."""
    cells = regexp_extract_all(
        row, lit(rf"<(?i:t[dh]){_TAG_END}({_text_before('/?t[dh]')})")
    )
    return transform(cells, lambda cell: trim(_strip_tags(cell)))


def _opening_tag(tag: str, attribute: str, value: str) -> str:
    # Use possessive quantifiers on groups: Java matches other kinds recursively and overflows the stack on long pages.
    attr_prefix = rf"\s*+(?i:{attribute})\s*+=\s*+"
    return rf"<((?i:{tag}))(?=\s)(?:(?!{attr_prefix}){_ATTRIBUTE})*+{attr_prefix}(?:{value}){_TAG_END}"


def _text_before(tag: str) -> str:
    return rf"(?:[^<]+|<(?!(?i:{tag})[\s/>]))*+"


def _strip_tags(markup: Column) -> Column:
    return regexp_replace(markup, rf"</?[a-zA-Z]\w*+{_TAG_END}", "")

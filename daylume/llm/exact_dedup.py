"""Exact deduplication by progressive refinement: text length, then prefix hash, then full-text hash."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from daylume.llm.corpus import (
    join_full_rows,
    pack_document,
    row_key,
    unpack_document,
    text_or_empty,
)
from daylume.operators.key_filter import DEFAULT_FILTER_BITS, flag_candidate_keys
from daylume.operators.skew import salted_join
from daylume.workspace import materialize


def mark_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] = (),
    prefix_chars: int = 64,
    filter_bits: int = DEFAULT_FILTER_BITS,
) -> DataFrame:
    """Return each row with ``keep_id`` (the maximum id among identical texts), ``group_size`` and ``kept``.

    Texts are grouped by length, then by a hash of their first ``prefix_chars`` characters. Only texts that still
    collide are hashed in full with SHA-256. Each stage passes its candidate keys to the next as a bitmap of
    ``filter_bits`` bits, so no text is shuffled. Both parameters affect performance only, never the result.

    Null and empty texts form one group. Duplicate rows each count towards ``group_size`` and get the same result.
    Null ids sort first, so they are kept only if the group has no non-null id. Empty input returns no rows.
    """
    length = octet_length(text_or_empty())
    prefix_hash = xxhash64(length, substring(text_or_empty(), 1, prefix_chars))

    fingerprints = materialize(
        docs.select(length.alias("length"), prefix_hash.alias("start")), "text-outlines"
    )
    length_flagged = flag_candidate_keys(
        fingerprints,
        ["length"],
        _find_duplicate_keys(fingerprints, "length"),
        "survives",
        filter_bits,
    )
    duplicate_prefixes = _find_duplicate_keys(
        length_flagged.filter("survives"), "start"
    )
    prefix_flagged = flag_candidate_keys(
        docs.select(pack_document(carry), "text"),
        [prefix_hash],
        duplicate_prefixes,
        "survives",
        filter_bits,
    )
    digest = when(col("survives"), unhex(sha2(text_or_empty(), 256)))
    hashed = materialize(
        prefix_flagged.select("document", digest.alias("digest")), "text-digests"
    )

    doc_id = col("document.doc_id")
    candidates = hashed.filter(col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.max(doc_id).alias("keep_id"), count("*").alias("group_size")
    )
    grouped_rows = salted_join(
        candidates, materialize(groups, "copy-groups"), ["digest"], "group_size", doc_id
    )
    unique_rows = hashed.filter(col("digest").isNull()).withColumns(
        {"keep_id": doc_id, "group_size": lit(1)}
    )
    marked = grouped_rows.unionByName(unique_rows).withColumn(
        "kept", doc_id.eqNullSafe(col("keep_id"))
    )
    return unpack_document(marked, "keep_id", "group_size", "kept")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping exactly one row with the maximum id per text and all its columns."""
    key = row_key("text")
    marked = mark_exact_duplicates(
        docs.select("doc_id", "text", key), carry=["row_key"]
    )
    return join_full_rows(docs, marked.filter("kept").select("row_key").distinct(), key)


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one row."""
    return df.groupBy(key).count().filter(col("count") > 1).select(key)

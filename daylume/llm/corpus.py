"""Column expressions and transformations shared by all corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_document(carry: Sequence[str] = (), id_column: str = "doc_id") -> Column:
    """Pack the id and passthrough columns into a ``document`` struct to isolate them from intermediate columns."""
    return struct(*map(column, dict.fromkeys([id_column, *carry]))).alias("document")


def unpack_document(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``document`` struct and append ``result_cols``, which replace fields of the same name."""
    fields = [
        name
        for name in df.schema["document"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("document")[name].alias(name) for name in fields), *result_cols
    )


def row_key(*key_cols: str) -> Column:
    """Build the null-safe ``row_key`` struct from ``doc_id`` and a hash of ``key_cols``."""
    hash_inputs = [
        expr for name in key_cols for expr in (col(name), col(name).isNull())
    ]
    return struct("doc_id", xxhash64(*hash_inputs).alias("content")).alias("row_key")


def join_full_rows(
    docs_df: DataFrame, selected_df: DataFrame, key: Column, *result_cols: str
) -> DataFrame:
    """Join ``selected_df`` to ``docs_df`` on ``row_key == key`` and return the full rows plus ``result_cols``.

    Operators select rows using narrow projections, so this is the only shuffle of the full texts. Rows of ``docs_df``
    with the same key are interchangeable and are deduplicated, so the join never fans out.
    """
    # Casting to the exact type of the stored keys lets the join reuse the deduplication shuffle.
    key = key.cast(selected_df.schema["row_key"].dataType).alias("row_key")
    deduped_df = docs_df.select(
        key, struct(*map(column, docs_df.columns)).alias("document")
    ).dropDuplicates(["row_key"])
    return unpack_document(
        deduped_df.join(
            selected_df.select("row_key", *result_cols).hint("merge"), "row_key"
        ),
        *result_cols
    )

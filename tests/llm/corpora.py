"""Small synthetic test corpora and brute-force reference helpers."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("source", pa.string()),
        ("lang", pa.string()),
    ]
)

# Names that the operators use for output and intermediate columns, plus two that need quoting.
CLASHING_COLUMNS = (
    "document content row_key count size kept keep_id component_id n_tokens spans matches score shard slot node epoch "
    "position _salt _word a.b c`d"
).split()


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optionally source and language."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    extra_columns = [lit(name).alias(name) for name in CLASHING_COLUMNS]
    return docs_df.select(
        "*", *extra_columns, create_map(lit("key"), lit(1)).alias("unorderable")
    )


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def index_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_component_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

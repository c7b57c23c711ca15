"""Training data pipeline from raw documents to tokens: language ID, exact dedup, near dedup, source mixing and BPE.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve the input columns and their values. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from daylume.llm.bpe import encode_documents
from daylume.llm.exact_dedup import drop_exact_duplicates
from daylume.llm.jaccard_join import drop_near_duplicates
from daylume.llm.language_id import fit_language_model, filter_by_language
from daylume.llm.mixing import mix_sources, cycle_weights
from daylume.llm.queries import (
    BPE_TOKENIZER,
    SOURCE_WEIGHTS,
    read_documents,
    resolve_tokenizer_path,
    with_digests,
)
from daylume.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters (including null text) or in which no language covers at least half the text.

    The model is fitted on rows with a ``lang`` label and applied to all rows. If no rows are labelled, only the
    letter check applies.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the highest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at a Jaccard threshold of 0.8 on five-word shingles and keep the lowest id in each cluster.

    Null and blank texts never match and are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, using the corpus word count as the budget. Each document appears zero to three times.

    A null source is treated as its own source. Documents with no words are never sampled.
    """
    return mix_sources(docs, cycle_weights(SOURCE_WEIGHTS), max_epochs=3).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and add digests of the ids and decoded text. Null text has no tokens."""
    return with_digests(
        encode_documents(
            docs,
            resolve_tokenizer_path(BPE_TOKENIZER),
            ["lang", "source"],
            round_trip=True,
        )
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_round_trip", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

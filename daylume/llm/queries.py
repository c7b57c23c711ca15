"""Predefined queries that run each operator with production settings on a directory of corpus Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from daylume.llm.bpe import encode_documents
from daylume.llm.corpus import text_or_empty
from daylume.llm.embedding_dedup import cluster_similar_vectors
from daylume.llm.exact_dedup import mark_exact_duplicates
from daylume.llm.jaccard_join import cluster_similar_documents
from daylume.llm.language_id import fit_language_model, identify_languages
from daylume.llm.licenses import scan_licenses
from daylume.llm.mixing import mix_sources, cycle_weights
from daylume.llm.pii import detect_pii
from daylume.llm.sharding import assign_shards
from daylume.llm.token_counts import count_tokens, read_piece_scores
from daylume.operators.evaluation import ensure_parallelism

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
BPE_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Brute-force reference implementations of three of the queries, in DuckDB SQL.
EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NGRAM_JACCARD_JOIN_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER reading, lead(word, 2) OVER reading) AS shingle
    FROM numbered WINDOW reading AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(1, n_words - 2)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept,
       (SELECT count(*) FROM links WHERE a = doc_id AND a != b) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

EMBEDDING_NEAR_DEDUP_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON len(x.vector) = len(y.vector)
    WHERE a != b AND list_cosine_similarity(x.vector, y.vector) >= 0.95
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def with_digests(encoded_df: DataFrame) -> DataFrame:
    """Replace the ``packed_ids`` and ``decoded`` columns with their SHA-256 digests."""
    digests = {
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(digests).drop("packed_ids", "decoded")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches as ``license:start:end:coverage``, and the best match by word count."""

    def sort_key(match: Column) -> Column:
        return struct(
            *(
                match[name].alias(name)
                for name in ("matched_words", "coverage", "license")
            )
        )

    def format_match(match: Column) -> Column:
        return format_string(
            "%s:%d:%d:%.3f",
            match["license"],
            match["start"],
            match["end"],
            match["coverage"],
        )

    best_match = array_max(transform("matches", sort_key))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        best_match["license"].alias("license"),
        coalesce(best_match["coverage"], lit(0.0)).alias("coverage"),
        array_join(transform("matches", format_match), ",").alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained from its duplicate group, the group size and the text's SHA-256."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    return mark_exact_duplicates(docs, carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, capped at three epochs."""
    return mix_sources(
        read_documents(spark, data_dir), cycle_weights(SOURCE_WEIGHTS), max_epochs=3
    ).usage()


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's unigram token count under a 32,000-piece vocabulary, and its size in bytes."""
    docs = ensure_parallelism(read_documents(spark, data_dir), "doc_id")
    return count_tokens(
        docs,
        read_piece_scores(resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and connected component, linking at word-trigram Jaccard similarity >= 0.9."""
    return cluster_similar_documents(
        read_documents(spark, data_dir), width=3, threshold=0.9
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    docs = ensure_parallelism(read_documents(spark, data_dir), "doc_id")
    tokenizer_path = resolve_tokenizer_path(BPE_TOKENIZER, tokenizer_dir)
    return with_digests(encode_documents(docs, tokenizer_path, round_trip=True)).drop(
        "token_ids"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards, with its record size (including a 16-byte header) and checksum.

    ``law`` is always ``rows``, meaning that shards are balanced by row count. Adding a shard would move rows between
    all shards, so ``grown_shard`` is null.
    """
    record_cols = {
        "size": octet_length(text_or_empty()).cast("long") + 16,
        "text_crc32": crc32(text_or_empty()),
    }
    sharded_df = assign_shards(
        read_documents(spark, data_dir).withColumns(record_cols),
        NUM_SHARDS,
        carry=[*record_cols, "source"],
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", *record_cols, balance_strategy, "shard", "slot", grown_shard, "source"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component, linking at cosine similarity >= 0.95."""
    return cluster_similar_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.95
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    return identify_languages(
        docs, fit_language_model(docs.filter(~col("held_out"))), carry=["held_out"]
    )

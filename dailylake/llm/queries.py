"""Predefined `(spark, data_dir)` jobs over a directory with the `documents`, `labels` and `pages` tables.

Tokenizer files are loaded from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.llm import bpe, language, mixing, quality, toxicity, warc
from dailylake.llm.exact_dedup import exact_duplicates
from dailylake.llm.near_dedup import find_near_duplicates
from dailylake.llm.shingles import NearDuplicateRule
from dailylake.llm.token_counts import TokenizerFile, count_tokens
from dailylake.operators.ordering import with_row_numbers
from dailylake.runtime import scratch_path

# Minimum score for a document to be classified as good (quality) or toxic (toxicity).
THRESHOLD = 0.3

TOKEN_LIMIT = 512


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary.read(
        _resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def assign_cyclic_weights(sizes: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code-point order, nulls last."""
    sources = sizes.selectExpr("source IS NULL AS unnamed", "source").distinct()
    return with_row_numbers(sources, ["unnamed", "source"], "place").selectExpr(
        "source", "(place - 1) % 3 + 1 AS weight"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded bytes."""
    return bpe.encode_and_decode(
        read(spark, data_dir, "documents"), read_vocabulary(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed `TOKEN_LIMIT` tokens."""
    tokenizer = TokenizerFile.read(
        _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    counts = count_tokens(read(spark, data_dir, "documents"), tokenizer)
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(0, 5)
    model = quality.fit_quality(
        docs, _read_labels(spark, data_dir, "quality").where(~held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out, *_prediction_columns("quality_score")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch directory, read them back and return the record metadata."""
    warc_dir = scratch_path(spark, "warc")
    warc.write_warc(read(spark, data_dir, "pages"), warc_dir)
    records = warc.resolve_revisits(warc.read_warc(spark, warc_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 3-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), NearDuplicateRule(words=3, similarity=0.85)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(1, 3)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", F.col("lang_score").alias("score")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by `assign_cyclic_weights` into a corpus of the same size, with at most three copies per document."""
    sizes = mixing.count_words(read(spark, data_dir, "documents"))
    plan = mixing.plan_mix(sizes, assign_cyclic_weights(sizes))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with supporting evidence, holding out a quarter of the labels for evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(2, 4)
    model = toxicity.fit_toxicity(
        docs, _read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    evidence_cols = [
        F.expr("array_join(toxic_terms, ' ') AS terms"),
        F.expr("get(neighbours, 0).doc_id AS nearest_example"),
    ]
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, *_prediction_columns("toxicity_score"), *evidence_cols
    )


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def _is_held_out(fold: int, n_folds: int) -> Column:
    return F.expr(f"crc32(binary(string(doc_id))) % {n_folds} = {fold}").alias(
        "held_out"
    )


def _prediction_columns(score_col: str) -> list[Column]:
    return [
        F.col(score_col).alias("score"),
        (F.col(score_col) >= THRESHOLD).cast("int").alias("predicted"),
    ]

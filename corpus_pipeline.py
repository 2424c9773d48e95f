"""Pipeline from raw documents to token ids: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `labels` tables.
All but the last return unmodified rows of `docs` with the same schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from dailylake.llm import bpe, mixing, quality
from dailylake.llm.exact_dedup import drop_exact_duplicates
from dailylake.llm.near_dedup import drop_near_duplicates
from dailylake.llm.queries import (
    THRESHOLD,
    assign_cyclic_weights,
    read,
    read_vocabulary,
)
from dailylake.runtime import tidy


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents and those rejected by a classifier trained on the labelled documents."""
    labels = read(spark, sf_dir, "labels").selectExpr("doc_id", "quality AS label")
    return quality.drop_low_quality(
        docs, quality.fit_quality(read(spark, sf_dir, "documents"), labels), THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so word counts per source follow the weights 1, 2, 3, 1, ...; repeated rows keep their id."""
    word_counts = mixing.count_words(docs)
    return mixing.apply_mix(
        docs, mixing.plan_mix(word_counts, assign_cyclic_weights(word_counts))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `source` and BPE tokens; `round_trip` is true if they decode to the original text."""
    return bpe.encode_and_decode(docs, read_vocabulary()).selectExpr(
        "doc_id",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS round_trip",
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared folder."""

    @tidy
    def run_stage(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    @tidy
    def build_training_tokens(docs: DataFrame) -> DataFrame:
        for _, stage in STAGES[:-1]:
            docs = run_stage(docs, stage)
        return STAGES[-1][1](spark, docs, sf_dir)

    return build_training_tokens(read(spark, sf_dir, "documents"))

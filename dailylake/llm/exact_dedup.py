"""Exact deduplication by chunk signatures, using only built-in Spark functions.

Texts are split into content-defined chunks. The distinct chunks are shuffled once and compared
byte for byte to detect hash collisions. Each document is then represented by its signature
(`recipe`), the ordered list of its chunk digests, which is a few hundred times smaller than the text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.llm.blocks import CLEAN_TEXT_EXPR
from dailylake.llm.selection import select_one_per_group
from dailylake.operators.skew import lookup_join, with_group_totals
from dailylake.runtime import store, tidy

_LOWERCASE_TEXT_EXPR = f"translate({CLEAN_TEXT_EXPR}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Matches a sentence or line, up to 512 characters at a time. The matches cover the entire text.
_SENTENCE_PATTERN = r"(?s)[^.\n]{0,511}."


@tidy
def exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 2048, digest_bits: int = 64
) -> DataFrame:
    """Group the texts that are identical after lower-casing A-Z.

    Returns one row per input row with `doc_id`, `keep_id` (the largest id in its group), `group_size`,
    `kept` and the `text_sha256` of the lower-cased text. Null and empty texts form one group. Duplicate
    rows are counted individually, and all rows with the largest id are kept. Null ids rank lowest.
    `chunk_bytes` and `digest_bits` do not affect the result; fewer bits only cause more hash collisions.
    """
    chunked = _chunk_documents(docs, chunk_bytes)
    digest_expr = f"shiftrightunsigned(xxhash64(chunk), {64 - digest_bits})"
    doc_chunks = chunked.selectExpr(
        "doc_id", "explode_outer(chunks) AS chunk"
    ).selectExpr("*", f"{digest_expr} AS digest")
    collisions = store(
        doc_chunks.select("digest", "chunk")
        .distinct()
        .groupBy("digest")
        .count()
        .where("count > 1"),
        "clashes",
    )
    signatures = store(
        _build_chunk_signatures(
            chunked, doc_chunks, collisions.select("digest"), digest_expr
        ),
        "recipes",
    )
    grouped = with_group_totals(
        signatures,
        ["recipe", "spelled_out"],
        "doc_id",
        keep_id=("max", "doc_id"),
        group_size=("sum", "1L"),
    )
    return grouped.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return one full row of `docs` per `exact_duplicates` group, even if several rows share its largest id."""
    groups = exact_duplicates(docs, **options)
    decisions = groups.selectExpr(
        "doc_id", "kept", "text_sha256 AS group_key", "text_sha256 AS text_key"
    )
    return select_one_per_group(docs, decisions, f"sha2({_LOWERCASE_TEXT_EXPR}, 256)")


def _chunk_documents(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return `doc_id`, the lower-cased `text` and its content-defined `chunks`.

    A sentence ends a chunk if its hash modulo `chunk_bytes` is less than its byte length. Chunks
    therefore average `chunk_bytes`, and identical passages get the same boundaries at any offset.
    """
    is_boundary_expr = (
        f"pmod(xxhash64(sentence), {chunk_bytes}) < octet_length(sentence)"
    )
    # An uppercase X cannot occur in the lower-cased text, so it is a safe chunk delimiter.
    delimited_expr = f"array_join(transform(sentences, sentence -> if({is_boundary_expr}, sentence || 'X', sentence)), '')"
    return (
        docs.selectExpr("doc_id", f"{_LOWERCASE_TEXT_EXPR} AS text")
        .withColumn(
            "sentences", F.regexp_extract_all("text", F.lit(_SENTENCE_PATTERN), 0)
        )
        .selectExpr("doc_id", "text", f"split({delimited_expr}, 'X') AS chunks")
    )


def _build_chunk_signatures(
    chunked: DataFrame, doc_chunks: DataFrame, collisions: DataFrame, digest_expr: str
) -> DataFrame:
    """Build each row's signature (`recipe`). Chunks with colliding digests are kept verbatim, in order, in `spelled_out`."""
    if collisions.isEmpty():
        annotated = chunked.selectExpr("*", "cast(NULL AS array<long>) AS unsure")
    else:
        doc_collisions = lookup_join(
            doc_chunks.drop("chunk"), collisions, ["digest"]
        ).groupBy(F.expr("doc_id AS owner"))
        doc_collisions = doc_collisions.agg(F.expr("collect_set(digest) AS unsure"))
        annotated = chunked.join(
            store(doc_collisions, "unsure"), F.expr("doc_id <=> owner"), "left"
        )
    return annotated.selectExpr(
        "doc_id",
        "sha2(text, 256) AS text_sha256",
        f"transform(chunks, chunk -> {digest_expr}) AS recipe",
        f"filter(chunks, chunk -> array_contains(unsure, {digest_expr})) AS spelled_out",
    )

"""Inspect inbox files without loading them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.csv import inferred_type
from dailylake.functions.encodings import (
    FALLBACK_ENCODING,
    decoded,
    detect_bom_encoding,
)
from dailylake.operators.skew import lookup_join
from dailylake.runtime import materialize
from dailylake.schemas import DECLARED_SCHEMAS
from dailylake.sources import csv_files
from dailylake.sources.inbox import (
    FILE_GROUP_KEYS,
    read_file_contents,
    filter_by_tables,
    filter_table_files,
    with_latest_file_flag,
)


def encodings(inbox: DataFrame) -> DataFrame:
    """Return each table file's encoding and, if it can be decoded, its total and non-ASCII character counts."""
    text_without_lead = "if(part = 0, text, substr(text, length(lead_text) + 1))"
    lead_text = f"if(encoding = '{FALLBACK_ENCODING}', decode(lead, '{FALLBACK_ENCODING}'), {decoded('lead')})"
    parts = (
        csv_files.with_text(filter_table_files(inbox))
        .selectExpr("*", f"{lead_text} AS lead_text")
        .withColumn("text", F.expr(text_without_lead))
    )
    return parts.groupBy("file_id", "encoding").agg(
        F.expr(
            f"any(part = 0 AND {detect_bom_encoding('file_bytes')} IS NOT NULL) AS has_bom"
        ),
        F.expr("sum(length(text)) AS char_count"),
        F.expr(
            r"sum(length(regexp_replace(text, r'[\x00-\x7F]+', ''))) AS non_ascii_count"
        ),
    )


def headers(inbox: DataFrame) -> DataFrame:
    """Report missing and unexpected columns in each file of a table with a declared schema."""
    parts = csv_files.decode_files(
        filter_table_files(filter_by_tables(inbox, DECLARED_SCHEMAS))
    )
    # Parts that contain only empty lines may precede the header.
    widest_header = F.expr(
        "max(struct(size(header), missing_columns, extra_columns, valid)) AS found"
    )
    return (
        parts.groupBy("file_id", "table_name")
        .agg(widest_header)
        .selectExpr(
            "file_id",
            "table_name",
            "array_join(found.missing_columns, ',') AS missing_columns",
            "array_join(found.extra_columns, ',') AS extra_columns",
            "found.valid AS accepted",
        )
    )


def infer_file_schemas(inbox: DataFrame) -> DataFrame:
    """Infer the column types of each table file from all of its values."""
    with_header = csv_files.decode_files(filter_table_files(inbox)).where(
        "size(header) > 0"
    )
    keys = ["file_id", "position", "column_name"]
    return csv_files.compute_type_evidence(
        csv_files.split_into_blocks(with_header), keys
    ).selectExpr(
        *keys,
        f"{inferred_type('evidence')} AS data_type",
        "value_count",
        "missing_count",
    )


def detect_schema_drift(inbox: DataFrame) -> DataFrame:
    """Find added columns, removed columns and type changes between an inbox's consecutive landed files."""
    valid_files = materialize(
        csv_files.decode_files(filter_table_files(inbox))
        .where("valid")
        .select("file_id", "modified_at", *FILE_GROUP_KEYS)
        .distinct()
    )
    previous_file_expr = (
        "lag(file_id) OVER (PARTITION BY inbox_id, table_name ORDER BY ingest_date)"
    )
    file_pairs = (
        with_latest_file_flag(valid_files, valid_files)
        .where("is_last")
        .selectExpr(
            "file_id", "table_name", f"{previous_file_expr} AS previous_file_id"
        )
        .where("previous_file_id IS NOT NULL")
        .selectExpr("*", "explode(array(file_id, previous_file_id)) AS described")
    )
    column_types = infer_file_schemas(inbox).withColumnRenamed("file_id", "described")
    return (
        file_pairs.join(column_types, "described")
        .groupBy("file_id", "column_name", "table_name", "previous_file_id")
        .agg(
            F.expr("max(if(described = file_id, NULL, data_type)) AS old_type"),
            F.expr("max(if(described = file_id, data_type, NULL)) AS new_type"),
        )
        .where("old_type IS DISTINCT FROM new_type")
    )


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Compute a content `digest` per table file. Digests are only comparable if read with the same part size."""
    parts = read_file_contents(files).withColumn(
        "digest", F.expr("sha2(file_bytes, 256)")
    )
    ordered_digests = "sort_array(collect_set(struct(part, digest))).digest"
    return parts.groupBy("file_id", "modified_at", *FILE_GROUP_KEYS).agg(
        F.expr(f"sha2(array_join({ordered_digests}, ''), 256) AS digest")
    )


def resent(inbox: DataFrame) -> DataFrame:
    """Find files that are byte-identical to an earlier file with the same name in the same inbox.

    Only a SHA-256 digest of each file is shuffled.
    """
    content_keys = ["inbox_id", "table_name", "digest"]
    files = materialize(
        compute_file_digests(filter_table_files(inbox).where("size_bytes > 0"))
    )
    originals = (
        files.groupBy(*content_keys)
        .agg(
            F.expr("min(struct(modified_at, file_id)) AS original"),
            F.expr("count(*) AS uploads"),
        )
        .where("uploads > 1")
    )
    return (
        lookup_join(files, originals, content_keys)
        .where("file_id <> original.file_id")
        .selectExpr(
            "file_id",
            "inbox_id",
            "table_name",
            "original.file_id AS original_file_id",
            "datediff(date(modified_at), date(original.modified_at)) AS days_later",
        )
    )

"""Queries that inspect the source files in the inboxes."""

from pyspark.sql import DataFrame, SparkSession

from dailylake.plans import file_audits
from dailylake.plans.code_pages import guess_code_pages
from dailylake.sources.inbox import manifest
from dailylake.sources.snapshot import Snapshot


def inbox_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending table files with their target table and date-based landing and archive paths."""
    return manifest(Snapshot(spark, data_dir).inbox())


def detect_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected encoding and character counts of each table file."""
    return file_audits.encodings(Snapshot(spark, data_dir).inbox())


def guess_legacy_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each table file, using the most likely code page for legacy files."""
    return guess_code_pages(Snapshot(spark, data_dir).inbox())


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and unexpected columns in each file of a table with a declared schema."""
    return file_audits.headers(Snapshot(spark, data_dir).inbox())


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each table file from its content."""
    return file_audits.infer_file_schemas(Snapshot(spark, data_dir).inbox())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, removed columns and type changes between consecutive batches."""
    return file_audits.detect_schema_drift(Snapshot(spark, data_dir).inbox())


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates of earlier files, whose records would be double-counted."""
    return file_audits.resent(Snapshot(spark, data_dir).inbox())

"""DuckDB SQL equivalents of the `files` queries that need no CSV parsing."""

_TABLE_FILES = r"""(
    SELECT *, file_path[:-5] AS table_name, modified_at::DATE AS ingest_date
    FROM inbox_files WHERE regexp_full_match(file_path, '[^/]+\.csv'))"""

INBOX_MANIFEST = f"""
    SELECT file_id, inbox_id, table_name, octet_length(file_bytes) AS size_bytes, ingest_date,
           table_name || strftime(ingest_date, '/%Y/%m/%d/') || table_name || '.parquet.gzip' AS landing_path,
           strftime(ingest_date, '%Y/%m/%d/') || file_path AS archive_path
    FROM {_TABLE_FILES}"""

RESENT_FILES = f"""
    SELECT file_id, inbox_id, table_name, first_value(file_id) OVER copies AS original_file_id,
           (ingest_date - first_value(ingest_date) OVER copies)::INTEGER AS days_later
    FROM {_TABLE_FILES} WHERE octet_length(file_bytes) > 0
    WINDOW copies AS (PARTITION BY inbox_id, file_path, file_bytes ORDER BY modified_at, file_id)
    QUALIFY file_id <> original_file_id"""

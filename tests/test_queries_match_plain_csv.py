"""Tests that compare inbox queries with a plain Python reference implementation that reads each CSV file."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import product

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from dailylake.queries import files as file_queries
from dailylake.queries import ingest, reports_sql, streams
from dailylake.schemas import DECLARED_SCHEMAS, landed_schema
from tests import plain_csv
from tests.helpers import assert_same_rows

REPORTS = {
    "channel_report": (
        reports_sql.CHANNEL_DAILY_REPORT,
        {"orders", "deliveries", "channels"},
    ),
    "payment_report": (reports_sql.PAYMENT_DAILY_REPORT, {"orders", "payments"}),
}


@pytest.fixture(scope="module")
def files(data_dir):
    return plain_csv.read_table_files(data_dir)


@pytest.fixture(scope="module")
def landed(files):
    return plain_csv.landed_files(files)


def records(files, table):
    return [
        (file, record) for file in files if file.table == table for record in file.good
    ]


def compute_expected_report(landed_files, job, as_of_date=date.max):
    with duckdb.connect() as conn:
        for table in DECLARED_SCHEMAS:
            schema = to_arrow_schema(landed_schema(table))
            rows = [
                dict(zip(schema.names, (*file.declared_values(record), file.day)))
                for file, record in records(landed_files, table)
                if file.day <= as_of_date
            ]
            conn.register(f"landed_{table}", pa.Table.from_pylist(rows, schema))
        return conn.sql(REPORTS[job][0]).fetchall()


def test_detect_file_encodings(spark, data_dir, files):
    def count_chars(text):
        return (
            (None, None)
            if text is None
            else (len(text), sum(ord(char) > 127 for char in text))
        )

    expected = [
        (file.file_id, file.encoding, bool(file.mark), *count_chars(file.text))
        for file in files
    ]
    assert_same_rows(file_queries.detect_file_encodings(spark, data_dir), expected)


def test_check_file_headers(spark, data_dir, files):
    expected = [
        (
            file.file_id,
            file.table,
            ",".join(file.missing_columns),
            ",".join(sorted(set(file.header) - set(DECLARED_SCHEMAS[file.table]))),
            file.valid,
        )
        for file in files
        if file.table in DECLARED_SCHEMAS
    ]
    assert_same_rows(file_queries.check_file_headers(spark, data_dir), expected)


def test_infer_csv_schemas(spark, data_dir, files):
    expected = []
    for file in files:
        for position, name in enumerate(file.header, 1):
            null_count = sum(
                record[name] in plain_csv.NULL_VALUES for record in file.complete
            )
            expected.append(
                (
                    file.file_id,
                    position,
                    name,
                    file.inferred[name],
                    len(file.complete) - null_count,
                    null_count,
                )
            )
    assert_same_rows(file_queries.infer_csv_schemas(spark, data_dir), expected)


def test_schema_drift_report(spark, data_dir, landed):
    sorted_files = sorted(landed, key=lambda file: file.slot)
    expected = [
        (
            new.file_id,
            name,
            new.table,
            old.file_id,
            old.inferred.get(name),
            new.inferred.get(name),
        )
        for old, new in zip(sorted_files, sorted_files[1:])
        if old.slot[:2] == new.slot[:2]
        for name in {*old.header, *new.header}
        if old.inferred.get(name) != new.inferred.get(name)
    ]
    assert_same_rows(file_queries.schema_drift_report(spark, data_dir), expected)


def test_ingest_inbox(spark, data_dir, files, landed):
    landed_ids = {file.file_id for file in landed}

    def get_expected_outcome(file):
        if not file.valid:
            return "failed", None, None
        return (
            "landed" if file.file_id in landed_ids else "replaced",
            len(file.good),
            len(file.bad),
        )

    expected = [
        (file.file_id, *file.slot, file.encoding, *get_expected_outcome(file))
        for file in files
    ]
    assert_same_rows(ingest.ingest_inbox(spark, data_dir), expected)


def test_ingest_resume(spark, duck, data_dir, files):
    archived_keys = set(
        duck.sql(
            "SELECT inbox_id, file_path, modified_at, size_bytes FROM archived_files"
        ).fetchall()
    )

    def is_archived(file):
        return (
            file.inbox_id,
            file.file_path,
            file.modified_at,
            len(file.file_bytes),
        ) in archived_keys

    latest_files = {
        file.slot: file for file in files if file.valid or is_archived(file)
    }

    def get_expected_outcome(file):
        if is_archived(file) or not file.valid:
            return "skipped" if is_archived(file) else "failed", 0
        return (
            ("landed", len(file.good))
            if latest_files[file.slot] is file
            else ("replaced", 0)
        )

    expected = [
        (file.file_id, *file.slot, *get_expected_outcome(file)) for file in files
    ]
    assert_same_rows(ingest.ingest_resume(spark, data_dir), expected)


def test_land_orders_csv(spark, data_dir, landed):
    expected = [
        (file.inbox_id, file.day, *file.declared_values(record))
        for file, record in records(landed, "orders")
    ]
    assert_same_rows(ingest.land_orders_csv(spark, data_dir), expected)


def test_land_payments_csv(spark, data_dir, landed):
    def serialize_extra_columns(record):
        extra_columns = sorted(set(record) - set(DECLARED_SCHEMAS["payments"]))
        return ";".join(
            f"{name}={record[name]}"
            for name in extra_columns
            if record[name] not in plain_csv.NULL_VALUES
        )

    expected = [
        (
            file.inbox_id,
            file.day,
            *file.declared_values(record),
            serialize_extra_columns(record) or None,
        )
        for file, record in records(landed, "payments")
    ]
    assert_same_rows(ingest.land_payments_csv(spark, data_dir), expected)


def test_land_channels_csv(spark, data_dir, landed):
    rows = [
        (*file.declared_values(record), file.day)
        for file, record in records(landed, "channels")
    ]
    rows.sort(key=lambda row: (row[3], row[2] or "", row[1] or ""))
    latest_by_channel = {row[0]: row for row in rows if row[0] is not None}
    assert_same_rows(
        ingest.land_channels_csv(spark, data_dir), latest_by_channel.values()
    )


def test_land_undeclared_tables(spark, data_dir, landed):
    fields_by_column = defaultdict(lambda: defaultdict(list))
    for file in landed:
        for name in file.header if file.table not in DECLARED_SCHEMAS else ():
            fields_by_column[file.table, name][file.day] += [
                record[name] for record in file.good
            ]
    expected = []
    for (table, name), fields_by_day in fields_by_column.items():
        dtype = plain_csv.infer_type(
            field for fields in fields_by_day.values() for field in fields
        )
        for day, fields in fields_by_day.items():
            values = [
                plain_csv.parse_field(field, dtype)
                for field in fields
                if field not in plain_csv.NULL_VALUES
            ]
            total = sum(map(len if dtype == "string" else float, values))
            expected.append((table, day, name, dtype, len(values), float(total)))
    assert_same_rows(ingest.land_undeclared_tables(spark, data_dir), expected, 1e-12)


def test_quarantine_bad_records(spark, data_dir, files):
    expected = [
        (file.file_id, number, file.table, *error)
        for file in files
        if file.valid
        for number, *error in file.bad
    ]
    assert_same_rows(ingest.quarantine_bad_records(spark, data_dir), expected)


def test_inbox_to_channel_report(spark, data_dir, landed):
    assert_same_rows(
        ingest.inbox_to_channel_report(spark, data_dir),
        compute_expected_report(landed, "channel_report"),
    )


def test_inbox_to_payment_report(spark, data_dir, landed):
    assert_same_rows(
        ingest.inbox_to_payment_report(spark, data_dir),
        compute_expected_report(landed, "payment_report"),
    )


def test_withdraw_resent_files(spark, data_dir, landed):
    first_seen = {
        (file.inbox_id, file.file_path, file.file_bytes): file.day
        for file in reversed(landed)
    }
    deduplicated = [
        file
        for file in landed
        if first_seen[file.inbox_id, file.file_path, file.file_bytes] == file.day
    ]
    assert len(deduplicated) < len(landed)
    amounts = defaultdict(lambda: ([], []))
    for job, (version, files) in product(REPORTS, enumerate([landed, deduplicated])):
        for row in compute_expected_report(files, job):
            amounts[job, *row[:3]][version].append(Decimal(str(row[5])))
    expected = [
        (*key, len(old), len(new), float(sum(old)), float(sum(new)))
        for key, (old, new) in amounts.items()
    ]
    assert_same_rows(ingest.withdraw_resent_files(spark, data_dir), expected)


def test_nightly_run(spark, data_dir, files, landed):
    expected = []
    for run_date in {file.day for file in files}:
        expected.append(
            (
                run_date,
                "ingest",
                "done",
                sum(len(file.good) for file in landed if file.day == run_date),
                None,
            )
        )
        for job, (_, inputs) in REPORTS.items():
            status = (
                "done"
                if inputs <= {file.table for file in landed if file.day <= run_date}
                else "waiting"
            )
            rows = compute_expected_report(landed, job, run_date)
            expected.append(
                (
                    run_date,
                    job,
                    status,
                    len(rows),
                    float(sum(Decimal(str(row[5])) for row in rows)),
                )
            )
    assert_same_rows(ingest.nightly_run(spark, data_dir), expected)


def test_stream_ingest_deliveries(spark, data_dir, files):
    deliveries = records([file for file in files if file.valid], "deliveries")
    expected = [
        (file.file_id, file.day, *file.declared_values(record))
        for file, record in deliveries
    ]
    assert_same_rows(streams.stream_ingest_deliveries(spark, data_dir), expected)

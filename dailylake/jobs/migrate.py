"""Migrate a legacy landing zone that stores its daily partitions in plain `YYYY/MM/DD` folders.

Spark cannot prune such folders, the ingest date appears only in the path, and each day's schema
was inferred from that day's file alone: id columns with nulls are doubles, as are empty columns.
Partitions that would corrupt a report are rejected without blocking the others.
"""

import re
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.csv import TEXT_EVIDENCE, TYPE_BY_EVIDENCE
from dailylake.functions.moments import day_folder
from dailylake.functions.numbers import (
    finite_or_null,
    merge_parts,
    rounded_sum,
    sum_parts,
)
from dailylake.functions.sql import is_in, literal
from dailylake.runtime import run_concurrently
from dailylake.schemas import (
    DECLARED_SCHEMAS,
    conform_to_schema,
    build_cast_exprs,
    required_columns,
    to_struct_type,
)
from dailylake.sources.columns import TYPE_EVIDENCE_SCHEMA, ColumnCatalog, TableColumns
from dailylake.sources.files import (
    appending,
    group_by_schema,
    exists,
    get_input_files,
    to_safe_folder_name,
    create_small_df,
)
from dailylake.sources.landing import LandingZone

OUTCOME_SCHEMA = to_struct_type(
    {"ingest_date": "date", "status": "string", "column_name": "string"}
)

_PATH_DATE_PATTERN = r"/(\d{4}/\d\d/\d\d)/[^/]+$"
_EVIDENCE_BY_TYPE = {
    data_type: bitmask for bitmask, data_type in TYPE_BY_EVIDENCE.items()
}


def migrate_table(legacy_root: str, zone: LandingZone, table: str) -> DataFrame:
    """Copy `<legacy_root>/<table>/YYYY/MM/DD/` into `zone`, leaving the source folders unchanged.

    Rows and columns are preserved and cast to the types the ingest job would assign, so it can keep
    loading the table; migrate a table before its first ingest. Columns are matched by name, and NaN
    becomes null. Returns one `OUTCOME_SCHEMA` row per daily partition, also saved to
    `<zone>/migrations`. A partition's `status` is

    * `missing_column` if it lacks the required column `column_name`;
    * `lossy_id` if casting that column to its declared type would change a value;
    * `loaded` otherwise. Only these partitions are written to the table.
    """
    spark = zone.spark
    table_root = f"{legacy_root}/{table}"
    reader = spark.read.schema(OUTCOME_SCHEMA).option("recursiveFileLookup", "true")
    files = (
        [
            file
            for file in get_input_files(reader.parquet(table_root))
            if _parse_path_date(file)
        ]
        if exists(spark, table_root)
        else []
    )
    validation_results = run_concurrently(
        spark,
        (
            partial(_read_and_validate, paths, zone, table)
            for paths in group_by_schema(spark, files)
        ),
    )
    errors_by_date = {
        day: error
        for day, *error in sorted(
            error for _, errors in validation_results for error in errors
        )
    }
    columns = TableColumns(table, {})
    for df, _ in validation_results:
        extra_columns = {
            name: data_type
            for name, data_type in df.dtypes
            if name not in (*DECLARED_SCHEMAS.get(table, ()), "ingest_date")
        }
        evidence_by_type = {} if table in DECLARED_SCHEMAS else _EVIDENCE_BY_TYPE
        columns = columns.widened(
            {
                name: evidence_by_type.get(data_type, TEXT_EVIDENCE)
                for name, data_type in extra_columns.items()
            }
        )
    ingest_dates = sorted(set(map(_parse_path_date, files)))
    if set(ingest_dates) - set(errors_by_date):
        catalog = ColumnCatalog(zone)
        target_types = {**columns.types, "ingest_date": "date"}
        catalog.save([columns])
        if evidence := [
            (None, table, name, column.evidence)
            for name, column in columns.added.items()
        ]:
            catalog.add_evidence(create_small_df(spark, TYPE_EVIDENCE_SCHEMA, evidence))
        conformed_dfs = (
            conform_to_schema(
                df.where(f"NOT {is_in('ingest_date', errors_by_date)}"), target_types
            )
            for df, _ in validation_results
        )
        zone.write_drops(
            table,
            reduce(DataFrame.union, conformed_dfs).toDF(
                *(columns.stored_names.get(name, name) for name in target_types)
            ),
        )
    outcomes = create_small_df(
        spark,
        OUTCOME_SCHEMA,
        [(day, *errors_by_date.get(day, ("loaded", None))) for day in ingest_dates],
    )
    appending(outcomes).save(zone.path(f"migrations/{to_safe_folder_name(table)}"))
    return outcomes


def _parse_path_date(file: str) -> date | None:
    date_match = re.search(_PATH_DATE_PATTERN, file)
    return date_match and date.fromisoformat(date_match[1].replace("/", "-"))


def _read_and_validate(
    paths: list[str], zone: LandingZone, table: str
) -> tuple[DataFrame, list[tuple[date, str, str]]]:
    """Read files that share a schema; return their rows and a (date, status, column) tuple per validation error."""
    ingest_date_expr = f"date(replace(regexp_extract(_metadata.file_path, r'{_PATH_DATE_PATTERN}'), '/', '-'))"
    df = zone.spark.read.parquet(*paths).withColumn(
        "ingest_date", F.expr(ingest_date_expr)
    )
    source_types = dict(df.dtypes)
    if missing_columns := [
        name for name in required_columns(table) if name not in source_types
    ]:
        return df, [
            (day, "missing_column", missing_columns[0])
            for day in set(map(_parse_path_date, paths))
        ]
    lossy_cast_checks = [
        f"WHEN {build_cast_exprs(name, source_types[name], target_type)[1]} THEN {literal(name)}"
        for name, target_type in DECLARED_SCHEMAS.get(table, {}).items()
        if source_types.get(name, target_type) != target_type
    ]
    if not lossy_cast_checks:
        return df, []
    lossy_casts = (
        df.selectExpr(
            "ingest_date",
            "'lossy_id'",
            f"CASE {' '.join(lossy_cast_checks)} END AS name",
        )
        .dropna()
        .distinct()
    )
    return df, list(map(tuple, lossy_casts.collect()))


def payment_control_totals(payments: DataFrame) -> DataFrame:
    """Compute control totals per ingest date for reconciling migrated payments with the legacy folders."""
    payment_totals = (
        payments.selectExpr(
            "ingest_date", "payment_id", f"{finite_or_null('payment_amount')} AS amount"
        )
        .groupBy("ingest_date", "payment_id")
        .agg(
            F.expr("count(*) AS row_count"), *map(F.expr, sum_parts("amount", "amount"))
        )
    )
    return (
        payment_totals.groupBy("ingest_date")
        .agg(
            F.expr("count(payment_id) AS distinct_payments"),
            F.expr("sum(row_count) AS row_count"),
            *map(F.expr, merge_parts("amount")),
        )
        .withColumn("folder", day_folder("ingest_date"))
        .selectExpr(
            "ingest_date",
            "concat('payments/', folder) AS folder",
            "row_count",
            "distinct_payments",
            f"{rounded_sum('amount')} AS amount_sum",
        )
    )


def payment_migration_report(outcomes: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each partition's migration status with its control totals in the new table (0 if it has no rows)."""
    daily_counts = payments.groupBy("ingest_date").agg(
        F.expr("count(payment_method) AS method_count"),
        F.expr("count(DISTINCT payment_order_id) AS distinct_bills"),
    )
    report = outcomes.join(
        payment_control_totals(payments).join(daily_counts, "ingest_date"),
        "ingest_date",
        "left",
    )
    return report.fillna(0).select(
        "ingest_date",
        "status",
        "row_count",
        "method_count",
        "distinct_payments",
        "distinct_bills",
        "amount_sum",
    )

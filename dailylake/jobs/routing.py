"""Final ingest step: route validated records to the table named after their source file."""

import hashlib
from collections import defaultdict
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.csv import TEXT_EVIDENCE
from dailylake.functions.sql import identifier, is_in, literal
from dailylake.operators.skew import lookup_join
from dailylake.runtime import run_concurrently
from dailylake.schemas import DECLARED_SCHEMAS
from dailylake.sources import csv_files
from dailylake.sources.archive import Archive
from dailylake.sources.columns import LINEAGE_COLUMNS, ColumnCatalog, TableColumns
from dailylake.sources.files import (
    appending,
    exists,
    glob_paths,
    move_into,
    staging_folder,
)
from dailylake.sources.inbox import FILE_GROUP_KEYS
from dailylake.sources.landing import LandingZone, repartition_by_ingest_date

# Upsert key: within a table, a landed file replaces the rows that match it on these columns.
_SLOT = ["inbox_id", "ingest_date"]


def table_key(table_name: str) -> str:
    """Return a SQL expression for the partition value of a table's staged blocks."""
    return f"md5({table_name})"


def land_tables(staged: DataFrame, landed: DataFrame, zone: LandingZone) -> None:
    """Write the `staged` blocks of the `landed` files, evolving each table's schema as needed.

    New columns are saved to the catalog before any rows are written, and widened types only after
    all rows are rewritten, so that a rerun after an interruption can detect the remaining work.
    """
    catalog = ColumnCatalog(zone)
    headers = landed.selectExpr("table_name", "ingest_date", "explode(header) AS name")
    headers_by_table = headers.groupBy("table_name").agg(
        F.collect_set("ingest_date"), F.collect_set("name")
    )
    current_schemas, tables = run_concurrently(
        zone.spark, [catalog.load, headers_by_table.collect]
    )
    days_by_table = {table: days for table, days, _ in tables}

    def get_current_schema(table: str) -> TableColumns:
        return current_schemas.get(table, TableColumns(table, {}))

    def write_declared_tables() -> None:
        extra_columns = {
            table: set(names) - set(DECLARED_SCHEMAS[table])
            for table, _, names in tables
            if table in DECLARED_SCHEMAS
        }
        target_schemas = [
            get_current_schema(table).widened(dict.fromkeys(names, TEXT_EVIDENCE))
            for table, names in extra_columns.items()
        ]
        _write_tables(
            target_schemas, current_schemas, days_by_table, staged, landed, zone
        )

    def write_undeclared_tables() -> None:
        if undeclared_tables := sorted(days_by_table.keys() - DECLARED_SCHEMAS.keys()):
            type_evidence = _collect_type_evidence(staged, landed, zone)
            target_schemas = [
                get_current_schema(table).judged_anew(type_evidence[table])
                for table in undeclared_tables
            ]
            _write_tables(
                target_schemas, current_schemas, days_by_table, staged, landed, zone
            )

    run_concurrently(zone.spark, [write_declared_tables, write_undeclared_tables])


def _write_tables(
    target_schemas: list[TableColumns],
    current_schemas: dict[str, TableColumns],
    days_by_table: dict[str, list[date]],
    staged: DataFrame,
    landed: DataFrame,
    zone: LandingZone,
) -> None:
    catalog = ColumnCatalog(zone)
    write_tasks = []
    extended_schemas = []
    retyped_schemas = []
    append_groups = defaultdict(list)
    for columns in target_schemas:
        table, days = columns.table, days_by_table[columns.table]
        current_schema = current_schemas.get(table, TableColumns(table, {}))
        if columns.retypes(current_schema):
            write_tasks.append(
                partial(_rebuild_table, staged, landed, current_schema, columns, zone)
            )
            retyped_schemas.append(columns)
            continue
        if columns != current_schemas.get(table):
            extended_schemas.append(columns)
        if existing_days := [
            day
            for day in days
            if exists(zone.spark, f"{zone.table_path(table)}/ingest_date={day}")
        ]:
            write_tasks.append(
                partial(_upsert_table, staged, landed, existing_days, columns, zone)
            )
        else:
            append_groups[
                tuple(columns.types.items()),
                tuple(columns.stored_names.items()),
                len(days) > 1,
            ].append(columns)
    write_tasks += [
        partial(_append_to_tables, staged, group, many_days, zone)
        for (*_, many_days), group in append_groups.items()
    ]
    catalog.save(extended_schemas)
    run_concurrently(zone.spark, write_tasks)
    catalog.save(retyped_schemas)


def _collect_type_evidence(
    staged: DataFrame, landed: DataFrame, zone: LandingZone
) -> dict[str, dict[str, int]]:
    """Collect type evidence by table and column, across all files each undeclared table will contain.

    Evidence is stored per file, so a replaced file stops affecting type inference, whichever run replaces it.
    """
    catalog = ColumnCatalog(zone)
    group_keys = ["table_name", "column_name"]
    undeclared_blocks = staged.where(
        f"NOT {is_in('table_key', map(_hash_table_name, DECLARED_SCHEMAS))}"
    )
    catalog.add_evidence(
        csv_files.compute_type_evidence(undeclared_blocks, ["file_id", *group_keys])
    )
    retained_files = (
        Archive(zone).landed_files().join(landed, list(FILE_GROUP_KEYS), "anti")
    )
    active_file_ids = landed.select("file_id").union(retained_files.select("file_id"))
    table_evidence = catalog.evidence().join(landed, "table_name", "semi")
    active_evidence = table_evidence.join(
        active_file_ids, "file_id", "semi"
    ).unionByName(table_evidence.where("file_id IS NULL"))
    evidence = defaultdict(dict)
    for table, column_name, bitmask in (
        active_evidence.groupBy(*group_keys).agg(F.bit_or("evidence")).collect()
    ):
        evidence[table][column_name] = bitmask
    return evidence


def _hash_table_name(table: str) -> str:
    return hashlib.md5(table.encode(), usedforsecurity=False).hexdigest()


def _filter_to_table(
    table: str, staged: DataFrame, landed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the staged blocks for `table` and their upsert keys."""
    upsert_keys = landed.where(f"table_name = {literal(table)}").select(*_SLOT)
    return staged.where(f"table_key = '{_hash_table_name(table)}'"), upsert_keys


def _rows(
    validated_blocks: DataFrame, columns: TableColumns, *passthrough_columns: str
) -> DataFrame:
    return csv_files.parse_records(
        validated_blocks,
        columns.types,
        [*LINEAGE_COLUMNS, *passthrough_columns],
        columns.stored_names,
    )


def _append_to_tables(
    staged: DataFrame, tables: list[TableColumns], many_days: bool, zone: LandingZone
) -> None:
    """Append new date partitions to any number of tables with the same schema in a single write."""
    paths = {
        _hash_table_name(columns.table): zone.table_path(columns.table)
        for columns in tables
    }
    used_names = {name.lower() for name in tables[0].stored_names.values()}
    key_column = next(
        name for name in map("table_{}".format, count()) if name not in used_names
    )
    rows = _rows(
        staged.where(is_in("table_key", paths)).withColumnRenamed(
            "table_key", key_column
        ),
        tables[0],
        key_column,
    )
    if len(tables) == 1:
        # A single-day load (the usual nightly case) needs no shuffle to keep the file count low.
        appending(
            (repartition_by_ingest_date(rows) if many_days else rows).drop(key_column),
            "ingest_date",
        ).save(*paths.values())
        return
    with staging_folder(zone.spark, "incoming", within=zone.root) as folder:
        appending(
            rows.hint("rebalance", key_column, "ingest_date"), key_column, "ingest_date"
        ).save(folder)
        for file in glob_paths(zone.spark, f"{folder}/*/*/*.parquet"):
            table_dir, date_dir, _ = file.split("/")[-3:]
            move_into(
                zone.spark, file, f"{paths[table_dir.partition('=')[2]]}/{date_dir}"
            )


def _upsert_table(
    staged: DataFrame,
    landed: DataFrame,
    begun: list[date],
    columns: TableColumns,
    zone: LandingZone,
) -> None:
    """Append new rows, rewriting only the existing partitions (`begun`) that have rows from the same inboxes."""
    validated_blocks, upsert_keys = _filter_to_table(columns.table, staged, landed)
    new_rows = _rows(validated_blocks, columns)
    existing_rows = columns.read(zone).where(is_in("ingest_date", begun))
    matched_keys = (
        existing_rows.select(*_SLOT).distinct().join(upsert_keys, _SLOT, "semi")
    )
    if stale_days := [
        row.ingest_date
        for row in matched_keys.select("ingest_date").distinct().collect()
    ]:
        is_stale_day = is_in("ingest_date", stale_days)
        retained_rows = lookup_join(
            existing_rows.where(is_stale_day), upsert_keys, _SLOT, "anti"
        )
        zone.rewrite_drops(
            columns.table,
            retained_rows.unionByName(new_rows.where(is_stale_day)),
            stale_days,
        )
        new_rows = new_rows.where(f"NOT {is_stale_day}")
    appending(repartition_by_ingest_date(new_rows), "ingest_date").save(
        zone.table_path(columns.table)
    )


def _rebuild_table(
    staged: DataFrame,
    landed: DataFrame,
    earlier: TableColumns,
    columns: TableColumns,
    zone: LandingZone,
) -> None:
    """Rebuild a table from the archive when a column needs a wider type.

    Casting the stored values is not enough: a code such as 007 has already lost its leading zeros.
    Only migrated rows, which have no source file in the archive, are cast.
    """
    archive, (validated_blocks, upsert_keys) = Archive(zone), _filter_to_table(
        columns.table, staged, landed
    )
    ledger_entries = archive.landed_files().where(
        f"table_name = {literal(columns.table)}"
    )
    archived_files = archive.copies_of(
        ledger_entries.join(upsert_keys, _SLOT, "anti"), columns.table
    )
    cast_exprs = {
        column.stored_as: F.expr(
            f"cast({identifier(column.stored_as)} AS {columns.types[name]})"
        )
        for name, column in earlier.added.items()
    }
    migrated_rows = earlier.read(zone).where("file_id IS NULL").withColumns(cast_exprs)
    rows = _rows(csv_files.read_validated_blocks(archived_files), columns).union(
        _rows(validated_blocks, columns)
    )
    days = [
        row.ingest_date
        for row in ledger_entries.select("ingest_date").distinct().collect()
    ]
    zone.rewrite_drops(
        columns.table, rows.unionByName(migrated_rows, allowMissingColumns=True), days
    )

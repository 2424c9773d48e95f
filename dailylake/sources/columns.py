"""Column catalog for landed tables, used to read all partitions of a table with one schema.

Declared tables start with their declared columns, and any extra source columns are stored as strings.
For other tables, each column is inferred as the narrowest type that fits every value in the landed files.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, count
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.csv import TYPE_BY_EVIDENCE
from dailylake.schemas import DECLARED_SCHEMAS, to_struct_type
from dailylake.sources.files import appending, read_table, create_small_df
from dailylake.sources.landing import LandingZone

# Columns that record the source of each landed row.
LINEAGE_COLUMNS = {"file_id": "bigint", "inbox_id": "bigint", "ingest_date": "date"}

_CATALOG_SCHEMA = to_struct_type(
    {
        "table_name": "string",
        "column_name": "string",
        "stored_as": "string",
        "evidence": "int",
        "saved_at": "timestamp",
    }
)

# Type inference evidence per file and column. Migrated rows have no `file_id`.
TYPE_EVIDENCE_SCHEMA = to_struct_type(
    {
        "file_id": "bigint",
        "table_name": "string",
        "column_name": "string",
        "evidence": "int",
    }
)

# Appends to the same folder share a staging directory, so they must not run concurrently.
_save_lock = Lock()


@dataclass(frozen=True)
class UndeclaredColumn:
    """A column that is not part of a declared schema.

    `stored_as` is the source column name, with a numeric suffix if it would otherwise collide
    with another column under Spark's case-insensitive resolution. Any `${` is escaped to
    prevent Spark SQL variable substitution.
    """

    stored_as: str
    evidence: int

    @property
    def data_type(self) -> str:
        return TYPE_BY_EVIDENCE[self.evidence]


@dataclass(frozen=True)
class TableColumns:
    """All columns of one table, keyed by source column name."""

    table: str
    added: Mapping[str, UndeclaredColumn]

    @property
    def types(self) -> dict[str, str]:
        added_types = {name: column.data_type for name, column in self.added.items()}
        return {**DECLARED_SCHEMAS.get(self.table, {}), **added_types}

    @property
    def stored_names(self) -> dict[str, str]:
        return {name: column.stored_as for name, column in self.added.items()}

    def widened(self, evidence: Mapping[str, int]) -> "TableColumns":
        """Return a copy with `evidence` merged in by column name, adding columns and widening types as needed."""
        added = dict(self.added)
        used_names = {
            name.lower()
            for name in (*LINEAGE_COLUMNS, *DECLARED_SCHEMAS.get(self.table, ()))
        }
        used_names.update(name.lower() for name in self.stored_names.values())
        for name, bits in sorted(evidence.items()):
            if name not in added:
                base_name = name.replace("${", "$_{") or "unnamed"
                candidates = chain([base_name], (f"{base_name}_{n}" for n in count(2)))
                added[name] = UndeclaredColumn(
                    next(c for c in candidates if c.lower() not in used_names), 0
                )
                used_names.add(added[name].stored_as.lower())
            added[name] = UndeclaredColumn(
                added[name].stored_as, added[name].evidence | bits
            )
        return TableColumns(self.table, dict(sorted(added.items())))

    def judged_anew(self, evidence: Mapping[str, int]) -> "TableColumns":
        """Return a copy with undeclared types re-inferred from `evidence` alone, adding any new columns."""
        reset_columns = {
            name: UndeclaredColumn(column.stored_as, 0)
            for name, column in self.added.items()
        }
        return TableColumns(self.table, reset_columns).widened(evidence)

    def retypes(self, previous: "TableColumns") -> bool:
        """Return whether a column type changed since `previous`, making its stored partitions incompatible."""
        return any(
            self.types[name] != data_type for name, data_type in previous.types.items()
        )

    def read(self, zone: LandingZone) -> DataFrame:
        """Read the whole table. Columns missing from a partition are read as null."""
        stored_types = {
            self.stored_names.get(name, name): data_type
            for name, data_type in self.types.items()
        }
        return read_table(
            zone.spark,
            zone.table_path(self.table),
            to_struct_type({**stored_types, **LINEAGE_COLUMNS}),
        )


@dataclass(frozen=True)
class ColumnCatalog:
    """An append-only Parquet catalog of a landing zone's tables and their undeclared columns."""

    zone: LandingZone

    def entries(self) -> DataFrame:
        """Return the latest entry per undeclared column, plus one row per table with a null `column_name`."""
        return (
            read_table(self.zone.spark, self.zone.path("columns"), _CATALOG_SCHEMA)
            .groupBy("table_name", "column_name", "stored_as")
            .agg(F.expr("max(struct(saved_at, evidence)).evidence AS evidence"))
        )

    def load(self) -> dict[str, TableColumns]:
        """Load the columns of every table with at least one landed file."""
        tables = defaultdict(dict)
        for table, name, stored_as, evidence in self.entries().collect():
            tables[table].update(
                {} if name is None else {name: UndeclaredColumn(stored_as, evidence)}
            )
        return {
            table: TableColumns(table, dict(sorted(added.items())))
            for table, added in tables.items()
        }

    def save(self, tables: list[TableColumns]) -> None:
        entries = [(columns.table, None, None, 0) for columns in tables]
        entries += [
            (columns.table, name, column.stored_as, column.evidence)
            for columns in tables
            for name, column in columns.added.items()
        ]
        if entries:
            entries_df = create_small_df(
                self.zone.spark, _CATALOG_SCHEMA[:-1], entries
            ).withColumn("saved_at", F.now())
            with _save_lock:
                appending(entries_df).save(self.zone.path("columns"))

    def evidence(self) -> DataFrame:
        return read_table(
            self.zone.spark, self.zone.path("evidence"), TYPE_EVIDENCE_SCHEMA
        )

    def add_evidence(self, evidence_df: DataFrame) -> None:
        appending(evidence_df.select(*TYPE_EVIDENCE_SCHEMA.names)).save(
            self.zone.path("evidence")
        )

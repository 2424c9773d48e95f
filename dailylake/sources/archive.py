"""Archive of ingested files: a raw copy of each file and a ledger that tracks them.

The ledger prevents a file from being loaded twice, so the inbox does not need to be emptied.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dailylake.functions.sql import literal
from dailylake.schemas import to_struct_type
from dailylake.sources.files import appending, read_table
from dailylake.sources.inbox import (
    FILE_PARTS_SCHEMA,
    filter_by_tables,
    filter_table_files,
    with_latest_file_flag,
)
from dailylake.sources.landing import LandingZone

LEDGER_SCHEMA = to_struct_type(
    {
        "file_id": "bigint",
        "inbox_id": "bigint",
        "file_path": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
        "table_name": "string",
        "ingest_date": "date",
        "encoding": "string",
        "doubtful": "boolean",
        "status": "string",
        "good_rows": "bigint",
        "bad_rows": "bigint",
        "consumed_at": "timestamp",
        "archived_on": "date",
    }
)

_ARCHIVED_PARTS_SCHEMA = StructType([*FILE_PARTS_SCHEMA, LEDGER_SCHEMA["ingest_date"]])


@dataclass(frozen=True)
class Archive:
    zone: LandingZone

    def ledger(self) -> DataFrame:
        return read_table(self.zone.spark, self.zone.path("ledger"), LEDGER_SCHEMA)

    def landed_files(self) -> DataFrame:
        """Return ledger entries for files whose rows are currently in the landed tables."""
        ledger_df = self.ledger()
        landed_df = ledger_df.where("status = 'landed'")
        latest_df = (
            with_latest_file_flag(landed_df, landed_df).where("is_last").drop("is_last")
        )
        return latest_df.join(
            ledger_df.where("status = 'withdrawn'").select("file_id"), "file_id", "anti"
        )

    def files(self) -> DataFrame:
        """Read archived files in the inbox format. An interrupted run may have left duplicates."""
        return read_table(
            self.zone.spark, self.zone.path("archive"), _ARCHIVED_PARTS_SCHEMA
        )

    def copies_of(self, entries_df: DataFrame, table: str) -> DataFrame:
        """Return the deduplicated contents of archived `table` files matching the given ledger entries."""
        archived_df = filter_table_files(filter_by_tables(self.files(), [table])).join(
            entries_df.select("file_id"), "file_id", "semi"
        )
        return archived_df.dropDuplicates(["file_id", "part"])

    def store(self, files_df: DataFrame) -> None:
        """Archive table files from `read_file_contents` byte for byte, partitioned by ingest date."""
        writer = appending(
            files_df.select(*_ARCHIVED_PARTS_SCHEMA.names), "ingest_date"
        )
        writer.option("compression", "zstd").save(self.zone.path("archive"))

    def record(self, outcomes_df: DataFrame, run_date: date) -> None:
        """Append file outcomes to the ledger. Call this only after the files' rows are written or withdrawn."""
        entries_df = outcomes_df.withColumns(
            {"consumed_at": F.now(), "archived_on": F.expr(literal(run_date))}
        )
        appending(
            entries_df.select(*LEDGER_SCHEMA.names).hint("rebalance"), "archived_on"
        ).save(self.zone.path("ledger"))

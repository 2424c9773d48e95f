"""Quarantine records that failed to load, keeping their raw text so that data producers can fix them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from dailylake.schemas import to_struct_type
from dailylake.sources.files import appending, read_table
from dailylake.sources.landing import LandingZone, repartition_by_ingest_date

BAD_RECORDS_SCHEMA = to_struct_type(
    {
        "file_id": "bigint",
        "record_no": "bigint",
        "table_name": "string",
        "reason": "string",
        "bad_column": "string",
        "bad_value": "string",
        "record_text": "string",
        "inbox_id": "bigint",
        "ingest_date": "date",
    }
)


@dataclass(frozen=True)
class Quarantine:
    zone: LandingZone

    def read(self) -> DataFrame:
        return read_table(
            self.zone.spark, self.zone.path("quarantine"), BAD_RECORDS_SCHEMA
        )

    def add(self, bad_records_df: DataFrame) -> None:
        """Append bad records, skipping any already written by an interrupted run."""
        new_df = bad_records_df.join(
            self.read(), ["ingest_date", "file_id", "record_no"], "anti"
        ).select(*BAD_RECORDS_SCHEMA.names)
        appending(repartition_by_ingest_date(new_df), "ingest_date").save(
            self.zone.path("quarantine")
        )

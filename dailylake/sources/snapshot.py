"""Read a snapshot: a directory containing an export of the landing zone, inboxes and job state.

landed_<table>.parquet    all landed rows of a declared table, with `ingest_date`
inbox_files.parquet       the files in the inboxes
archived_files.parquet    the files consumed by earlier runs
job_runs.parquet          the run log
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dailylake.sources.inbox import FILES_SCHEMA
from dailylake.sources.landing import LandingZone, Tables


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    @property
    def zone(self) -> LandingZone:
        return LandingZone(self.spark, self.folder, layout="landed_{}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.zone.read(name)

    def tables(self, *names: str) -> Tables:
        return self.zone.read_all(names)

    def inbox(self) -> DataFrame:
        return self.spark.read.schema(FILES_SCHEMA).parquet(
            self.zone.path("inbox_files.parquet")
        )

    def consumed_files(self) -> DataFrame:
        return self.spark.read.parquet(self.zone.path("archived_files.parquet"))

    def runs(self) -> DataFrame:
        return self.spark.read.schema("job_name string, run_date date").parquet(
            self.zone.path("job_runs.parquet")
        )

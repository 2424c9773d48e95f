"""Log completed runs and derive the watermark from which each job resumes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.functions.sql import literal
from dailylake.schemas import to_struct_type
from dailylake.sources.files import appending, to_safe_folder_name, read_table

# The first day of business. A job with no previous runs starts reading from this date.
INITIAL_WATERMARK = date(2021, 8, 14)

# A `windowed` run reads only data landed since the previous run, so the partitions it writes may be incomplete.
RUN_LOG_SCHEMA = to_struct_type(
    {
        "job_name": "string",
        "run_date": "date",
        "finished_at": "timestamp",
        "windowed": "boolean",
    }
)


def get_watermarks(runs_df: DataFrame) -> DataFrame:
    """Return each job's watermark, the date of its latest completed run, in the `mark` column."""
    return runs_df.groupBy("job_name").agg(F.expr("max(run_date) AS mark"))


def get_job_watermark(runs_df: DataFrame, job_name: str) -> date:
    """Return the job's watermark, or `INITIAL_WATERMARK` if it has never run."""
    return (
        runs_df.where(f"job_name = {literal(job_name)}")
        .agg(F.max("run_date"))
        .first()[0]
        or INITIAL_WATERMARK
    )


@dataclass(frozen=True)
class RunLog:
    """An append-only Parquet table of completed runs, with one partition per job.

    A watermark is the maximum run date, so duplicate entries and backfills never move it
    back. Each job writes only to its own partition, so different jobs can log concurrently.
    """

    spark: SparkSession
    path: str

    def runs(self) -> DataFrame:
        return read_table(self.spark, self.path, RUN_LOG_SCHEMA).select(
            *RUN_LOG_SCHEMA.names
        )

    def mark(self, job_name: str) -> date:
        return get_job_watermark(self.runs(), job_name)

    def complete_mark(self, job_name: str) -> date:
        """Return the job's watermark, ignoring windowed runs."""
        return get_job_watermark(self.runs().where("windowed IS NOT TRUE"), job_name)

    def record(self, job_name: str, run_date: date, windowed: bool = False) -> None:
        """Log a run; call this only after its output is written."""
        run_df = self.spark.sql(
            f"SELECT {literal(job_name)}, {literal(run_date)}, now(), {windowed}"
        ).toDF(*RUN_LOG_SCHEMA.names)
        appending(run_df).save(f"{self.path}/writer={to_safe_folder_name(job_name)}")

    def extend(self, runs_df: DataFrame) -> None:
        """Import runs from another log."""
        appending(runs_df.select("job_name", "run_date")).save(
            f"{self.path}/writer=import"
        )

"""The landing zone: one gzip Parquet table per file name, partitioned by ingest date.

<root>/tables/<table>/ingest_date=YYYY-MM-DD/   table data; each daily partition is called a *drop*
<root>/columns/, evidence/                      column catalog; per-file type inference evidence
<root>/archive/, ledger/, quarantine/           processed files, their ledger, bad records
<root>/runs/, journal/                          run log; in-progress partition rewrites
"""

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from dailylake.functions.sql import literal
from dailylake.runtime import run_concurrently
from dailylake.schemas import (
    conform_to_schema,
    landed_schema,
    check_required_columns,
    required_columns,
    to_struct_type,
)
from dailylake.sources.files import (
    group_by_schema,
    get_input_files,
    to_safe_folder_name,
    read_table,
    replacing,
)
from dailylake.sources.journal import Journal
from dailylake.sources.run_log import RunLog

Tables = Mapping[str, DataFrame]

_PARTITION_PATTERN = re.compile(r"/ingest_date=(\d{4}-\d\d-\d\d)/[^/]+$")


def filter_by_ingest_date(
    df: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter to ingest dates from `first` to `last` inclusive, pruning all other partitions."""
    if first:
        df = df.where(f"ingest_date >= {literal(first)}")
    if last:
        df = df.where(f"ingest_date <= {literal(last)}")
    return df


def get_max_ingest_date(*tables: DataFrame) -> date | None:
    """Return the maximum `ingest_date` across the tables."""
    dates_df = reduce(DataFrame.union, (df.select("ingest_date") for df in tables))
    return dates_df.selectExpr("max(ingest_date)").first()[0]


def split_date_ranges(
    tables: Iterable[DataFrame], max_ranges: int
) -> list[tuple[date | None, date | None]]:
    """Split ingest dates into at most `max_ranges` ranges, leaving the first and last open-ended.

    The last range contains the latest partition of every table, so a job that processes the
    ranges in order receives new data from all its inputs in the final batch.
    """
    bounds_df = reduce(
        DataFrame.union,
        (df.selectExpr("min(ingest_date) a", "max(ingest_date) b") for df in tables),
    )
    first, last = bounds_df.selectExpr("min(a)", "min(b)").first()
    num_days = (last - first).days + 1 if first else 1
    days_per_range = math.ceil(num_days / max_ranges)
    start_dates = [
        first + timedelta(days=offset)
        for offset in range(days_per_range, num_days, days_per_range)
    ]
    return list(
        zip(
            [None, *start_dates],
            [*(start - timedelta(days=1) for start in start_dates), None],
        )
    )


def repartition_by_ingest_date(df: DataFrame) -> DataFrame:
    """Rebalance by `ingest_date` before writing, coalescing small partitions and splitting large ones."""
    return df.hint("rebalance", "ingest_date")


@dataclass(frozen=True)
class LandingZone:
    """The landed tables under `root`. `layout` is the table path template, relative to `root`."""

    spark: SparkSession
    root: str
    layout: str = "tables/{}"

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, self.path("runs"))

    @property
    def journal(self) -> Journal:
        return Journal(self.spark, self.path("journal"))

    def path(self, relative_path: str) -> str:
        return f"{self.root.rstrip('/')}/{relative_path}"

    def table_path(self, table: str) -> str:
        return self.path(self.layout.format(to_safe_folder_name(table)))

    def read(
        self, table: str, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Read the declared columns of a declared table for a range of ingest dates.

        Dates with no partition are skipped. Each partition is validated separately: a missing
        required column raises an error and a missing optional column is read as null. Columns
        stored with a different type are cast, and the job fails if a cast would change a value.
        """
        path = self.table_path(table)
        schema = landed_schema(table)
        table_df = read_table(self.spark, path, schema)
        files = [
            file
            for file in get_input_files(table_df)
            if _may_overlap_date_range(file, first, last)
        ]
        reader = self.spark.read.options(
            **({"basePath": path} if any(map(_PARTITION_PATTERN.search, files)) else {})
        )
        schema_groups = [
            (reader.parquet(paths[0]), paths)
            for paths in group_by_schema(self.spark, files)
        ]
        for sample_df, paths in schema_groups:
            check_required_columns(
                sample_df, table, [*required_columns(table), "ingest_date"], paths[0]
            )
        declared_types = dict(table_df.dtypes)
        if any(
            declared_types.get(name, data_type) != data_type
            for sample_df, _ in schema_groups
            for name, data_type in sample_df.dtypes
        ):
            group_dfs = (
                reader.schema(sample_df.schema).parquet(*paths)
                for sample_df, paths in schema_groups
            )
            table_df = reduce(
                DataFrame.union,
                (conform_to_schema(df, declared_types) for df in group_dfs),
            )
        return filter_by_ingest_date(table_df.select(*schema.names), first, last)

    def read_all(
        self, tables: Iterable[str], first: date | None = None, last: date | None = None
    ) -> Tables:
        """Call `read` for multiple tables, listing their files concurrently."""
        tables = list(tables)
        read_tasks = (partial(self.read, table, first, last) for table in tables)
        return dict(zip(tables, run_concurrently(self.spark, read_tasks)))

    def last_drop(self, tables: Iterable[str]) -> date | None:
        """Return the latest ingest date across the tables."""
        date_schema = to_struct_type({"ingest_date": "date"})
        return get_max_ingest_date(
            *(
                read_table(self.spark, self.table_path(table), date_schema)
                for table in tables
            )
        )

    def write_drops(self, table: str, df: DataFrame) -> None:
        """Overwrite the daily partitions present in `df`, leaving all others unchanged."""
        replacing(repartition_by_ingest_date(df), "ingest_date").save(
            self.table_path(table)
        )

    def rewrite_drops(self, table: str, df: DataFrame, days: Iterable[date]) -> None:
        """Crash-safe version of `write_drops`, for rows derived from the partitions they overwrite.

        Any date in `days` with no rows in `df` is overwritten with an empty partition.
        """
        self.journal.rewrite(
            self.table_path(table), df, ["ingest_date"], [(day,) for day in days]
        )


def _may_overlap_date_range(
    file_path: str, first: date | None, last: date | None
) -> bool:
    match = _PARTITION_PATTERN.search(file_path)
    return not match or (first or date.min) <= date.fromisoformat(match[1]) <= (
        last or date.max
    )

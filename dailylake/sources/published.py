"""Read and write published reports: gzip Parquet partitioned by `year`, `month` and `day`."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dailylake.functions.sql import is_in
from dailylake.runtime import run_concurrently, get_default_parallelism
from dailylake.sources.files import (
    glob_paths,
    read_table,
    replacing,
    write_empty_partition,
)

DAY_COLUMNS = ("year", "month", "day")

Day = tuple[int, int, int]

_DAY_PARTITION_PATTERN = re.compile(r"/year=(-?\d+)/month=(-?\d+)/day=(-?\d+)$")


def build_day_filter(days: Iterable[Day], columns: Sequence[str] = DAY_COLUMNS) -> str:
    """Build a SQL predicate for `days` that allows partition and Parquet row group pruning."""
    days_by_month = defaultdict(list)
    for year, month, day in sorted(days):
        days_by_month[year, month].append(day)
    predicates = [
        f"({columns[0]} = {year} AND {columns[1]} = {month} AND {is_in(columns[2], month_days)})"
        for (year, month), month_days in days_by_month.items()
    ]
    return " OR ".join(predicates) or "false"


@dataclass(frozen=True)
class PublishedReport:
    """A report's output table, written in whole day partitions. Assumes a single writer at a time."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, self.schema).select(*self.schema.names)

    def write_days(self, df: DataFrame) -> None:
        """Overwrite each day partition in `df` with one file sorted by key, leaving other partitions unchanged."""
        sorted_df = (
            df.select(*self.schema.names)
            .repartition(get_default_parallelism(self.spark), *DAY_COLUMNS)
            .sortWithinPartitions(*self.keys)
        )
        replacing(sorted_df, *DAY_COLUMNS).save(self.path)

    def rewrite(self, df: DataFrame, days: DataFrame | None = None) -> None:
        """Overwrite the partitions for `days` with `df`, or the whole report if `days` is None.

        An existing partition left without rows is overwritten with an empty file, so any
        Parquet reader sees the deletion. `df` is evaluated twice and should be materialized.
        """
        published_days = self._published_days()
        if not published_days:
            self.write_days(df)
            return
        written_days, _ = run_concurrently(
            self.spark,
            [df.select(*DAY_COLUMNS).distinct().collect, partial(self.write_days, df)],
        )
        stale_days = published_days - set(map(tuple, written_days))
        if stale_days:
            stale_days = set(
                map(
                    tuple,
                    self.read()
                    .where(build_day_filter(stale_days))
                    .select(*DAY_COLUMNS)
                    .distinct()
                    .collect(),
                )
            )
        if stale_days and days is not None:
            stale_days = set(
                map(
                    tuple,
                    days.where(build_day_filter(stale_days))
                    .select(*DAY_COLUMNS)
                    .collect(),
                )
            )
        write_empty = partial(write_empty_partition, self.spark, self.path, self.schema)
        run_concurrently(
            self.spark,
            (partial(write_empty, dict(zip(DAY_COLUMNS, day))) for day in stale_days),
        )

    def _published_days(self) -> set[Day]:
        paths = glob_paths(self.spark, f"{self.path}/year=*/month=*/day=*")
        return {
            tuple(map(int, match.groups()))
            for match in map(_DAY_PARTITION_PATTERN.search, paths)
            if match
        }

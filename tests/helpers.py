"""Test utilities: Spark session setup, test data builders and assertions."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dailylake.schemas import landed_schema
from dailylake.sources import journal
from dailylake.sources.files import write_empty_partition
from dailylake.sources.inbox import FILES_SCHEMA


def create_local_session(shared_dir: Path) -> SparkSession:
    """Create a local session in a time zone far from UTC, with a DST transition in the data's date range."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(shared_dir))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


@contextmanager
def stopping(
    owner: object, name: str, times: int = 1, after: bool = False
) -> Iterator[None]:
    """Make the first `times` calls to a function raise `SimulatedCrash`. If `after` is set, the function runs first."""
    original = getattr(owner, name)
    call_counter = count()

    def crashing_wrapper(*args):
        if next(call_counter) >= times:
            return original(*args)
        if after:
            original(*args)
        raise SimulatedCrash

    with patch.object(owner, name, crashing_wrapper):
        yield


@contextmanager
def stopping_inside_commit() -> Iterator[None]:
    """Crash a journalled rewrite mid-commit, after the old rows are deleted but before the new ones are written."""

    def make_crashing_writer(df: DataFrame, *partition_cols: str) -> SimpleNamespace:
        def save(path: str) -> None:
            for partition in df.select(*partition_cols).distinct().collect():
                write_empty_partition(
                    df.sparkSession, path, df.schema, partition.asDict()
                )
            raise SimulatedCrash

        return SimpleNamespace(save=save)

    with patch.object(journal, "replacing", make_crashing_writer):
        yield


def write_inbox_file(path: Path, content: bytes, arrived: int = 1) -> None:
    """Write a file and set its modification time to noon UTC on `day(arrived)`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (datetime(2021, 9, arrived, 12, tzinfo=UTC).timestamp(),) * 2)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a snapshot."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def day(number: int) -> date:
    """Return the given day of September 2021."""
    return date(2021, 9, number)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def landed(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, landed_schema(table), rows)


def order(number: int | None, created_day: int, arrived: int, **overrides) -> dict:
    """Build a finished order for channel 1, using its order id as the delivery and payment join keys."""
    return {
        "order_id": number,
        "store_id": 1,
        "channel_id": 1,
        "delivery_order_id": number,
        "payment_order_id": number,
        "order_status": "FINISHED",
        "order_amount": 10.0,
        "order_delivery_fee": 1.0,
        "order_delivery_cost": 2.0,
        "order_moment_created": f"{day(created_day)} 12:00:00",
        "order_created_day": created_day,
        "order_created_month": 9,
        "order_created_year": 2021,
        "ingest_date": day(arrived),
        **overrides,
    }


def make_delivery(join_key: int | None, arrived: int, **overrides) -> dict:
    return {
        "delivery_id": join_key,
        "delivery_order_id": join_key,
        "delivery_status": "DELIVERED",
        "delivery_distance_meters": 1000.0,
        "ingest_date": day(arrived),
        **overrides,
    }


def make_payment(join_key: int | None, arrived: int, **overrides) -> dict:
    return {
        "payment_id": join_key,
        "payment_order_id": join_key,
        "payment_amount": 11.0,
        "payment_fee": 0.5,
        "payment_method": "CASH",
        "payment_status": "PAID",
        "ingest_date": day(arrived),
        **overrides,
    }


def make_channel(number: int, channel_type: str | None, arrived: int) -> dict:
    return {
        "channel_id": number,
        "channel_name": "Shop",
        "channel_type": channel_type,
        "ingest_date": day(arrived),
    }


def make_upload(
    file_id: int,
    path: str,
    content: str | bytes,
    arrived: int = 1,
    hour: int = 0,
    inbox_id: int = 1,
) -> dict:
    return {
        "file_id": file_id,
        "inbox_id": inbox_id,
        "file_path": path,
        "modified_at": datetime(2021, 9, arrived, hour),
        "file_bytes": content.encode() if isinstance(content, str) else content,
    }


def inbox(spark: SparkSession, uploads: Iterable[dict]) -> DataFrame:
    return make_df(spark, FILES_SCHEMA, uploads)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 0.0,
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles must be equal unless `tolerance` is set."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_max_metric(df: DataFrame, name: str) -> int:
    """Return the maximum of a metric, such as `numOutputRows`, across the plan nodes of an already executed `df`."""

    def iter_metric_values(plan) -> Iterator[int]:
        if plan.metrics().contains(name):
            yield plan.metrics().apply(name).value()
        if plan.nodeName() == "AdaptiveSparkPlan":
            yield from iter_metric_values(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            yield from iter_metric_values(plan.plan())
        for child_index in range(plan.children().size()):
            yield from iter_metric_values(plan.children().apply(child_index))

    return max(iter_metric_values(df._jdf.queryExecution().executedPlan()))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of input records read by its Spark jobs."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def list_parquet_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def _sort_key(row: tuple) -> list:
    return [
        (0, 0) if value is None else (1, 0) if value != value else (2, value)
        for value in row
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (a != a and b != b) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    return a == b

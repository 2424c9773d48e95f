"""Shared scratch space, lineage cuts and concurrent Spark actions."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from pathlib import Path
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 16

_ROWS_PER_TASK = 200_000
_MIN_ROWS_PER_TASK = 10_000

_settings_lock = RLock()

# The folders that `store` and `materialize` have made inside the innermost `releasing_intermediates`.
_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "intermediates", default=None
)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def distribute_package(spark: SparkSession) -> None:
    """Let the Python workers of a local session import this package from wherever it lies.

    On a cluster the package must be installed or given in `--py-files`.
    """
    if is_local(spark):
        environment = spark.sparkContext.environment
        folders = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(__file__).resolve().parents[1]),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(filter(None, folders))
        )


@contextmanager
def unless_set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply for the `with` block those of the `settings` that the session does not set itself."""
    with _settings_lock:
        added = {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in added.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in added:
                spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="dailylake-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Hadoop's file system and path object for any path that Spark can read."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        located.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        located,
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path inside the shared folder."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into the shared folder, where they outlive any executor."""
    get_shared_dir(rows.sparkSession)
    kept = rows.checkpoint()
    if (made := _intermediate_paths.get()) is not None:
        made.append(kept._jdf.logicalPlan().rdd().getCheckpointFile().get())
    return kept


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` as a Parquet table in the shared folder and read it back.

    Loops need this instead of `materialize`. A checkpoint inherits its plan's estimated size,
    which every join multiplies, until merely computing the estimate stalls the planner.
    """
    path = scratch_path(rows.sparkSession, purpose)
    if (made := _intermediate_paths.get()) is not None:
        made.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Remove at the end of the `with` block what `store` and `materialize` wrote inside it."""
    made: list[str] = []
    scope = _intermediate_paths.set(made)
    try:
        yield
    finally:
        _intermediate_paths.reset(scope)
        for path in made:
            system, located = get_hadoop_fs_and_path(spark, path)
            system.delete(located, True)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator on DataFrames leave only its result in the shared folder."""

    @wraps(operator)
    def tidied(*arguments, **options) -> DataFrame:
        rows = next(
            value
            for value in (*arguments, *options.values())
            if isinstance(value, DataFrame)
        )
        outer = copy_context()
        with releasing_intermediates(rows.sparkSession):
            return outer.run(
                store, operator(*arguments, **options), operator.__name__.strip("_")
            )

    return tidied


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The task count of a shuffle that adaptive execution does not coalesce."""
    return max(
        get_default_parallelism(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """A task count for rows that cost far more work than their bytes would make Spark think."""
    wanted = max(get_default_parallelism(spark), row_count // _ROWS_PER_TASK)
    return min(
        wanted, get_shuffle_partitions(spark), row_count // _MIN_ROWS_PER_TASK + 2
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions side by side and return their results in order.

    All actions run to their end before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

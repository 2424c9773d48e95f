"""File sources for streaming jobs, and helpers to run and backfill those jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dailylake.runtime import (
    run_concurrently,
    get_default_parallelism,
    is_local,
    unless_set,
)
from dailylake.sources.landing import filter_by_ingest_date, split_date_ranges

# Keep state on executor disk instead of the heap, checkpoint only each batch's changes, and skip
# the read before each write that tracks row counts. Explicit session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileSource:
    """An append-only directory of Parquet files used as a streaming source."""

    spark: SparkSession
    path: str
    schema: StructType

    def send(self, df: DataFrame) -> None:
        df.select(*self.schema.names).write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame. Each batch reads all new files, so days arrive in write order."""
        return self.spark.readStream.schema(self.schema).parquet(self.path)


def run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, more_to_come: bool = False
) -> None:
    """Start the query from its checkpoint, process all available data, and stop.

    A trailing no-data micro-batch applies the final watermark. Set `more_to_come` to leave that to the next run.
    """
    settings = dict(STATE_STORE_SETTINGS)
    if more_to_come:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(get_default_parallelism(spark))
    with unless_set(spark, settings):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def replay(
    history: Sequence[tuple[FileSource, DataFrame]],
    job: Callable[..., DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job by writing each source's history in batches, ordered by ingest date.

    `job` takes one stream per source. It is restarted for every batch and restores its state
    from its checkpoint.
    """
    spark = history[0][0].spark
    date_ranges = split_date_ranges([df for _, df in history], num_batches)
    for batch_number, (start_date, end_date) in enumerate(date_ranges, 1):
        run_concurrently(
            spark,
            (
                partial(source.send, filter_by_ingest_date(df, start_date, end_date))
                for source, df in history
            ),
        )
        run_until_caught_up(
            spark,
            job(*(source.stream() for source, _ in history)),
            more_to_come=batch_number < len(date_ranges),
        )

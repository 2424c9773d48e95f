"""Sinks for streaming jobs. Each job owns a directory containing its `checkpoint` and its tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dailylake.functions.sql import is_in
from dailylake.runtime import releasing_intermediates
from dailylake.sources.files import read_table, replacing
from dailylake.sources.journal import Journal


def output_path(folder: str) -> str:
    return f"{folder}/table"


def read_output(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output table of the job that owns `folder`."""
    return read_table(spark, output_path(folder), schema).select(*schema.names)


def write_foreach_batch(
    rows: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` on each micro-batch. A restart may replay the last batch."""

    def process_and_release(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_intermediates(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return rows.writeStream.foreachBatch(process_and_release).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def append_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Append a batch to a table idempotently by overwriting the partitions for its `batch_id`."""
    replacing(
        rows.withColumn("batch_id", F.lit(batch_id)), *partitions, "batch_id"
    ).save(path)


def merge_batch(
    batch_df: DataFrame,
    path: str,
    batch_id: int,
    partitions: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge a batch into the affected partitions of a state table with `merge_fn` and return their updated rows.

    Each partition stores the id of the last batch merged into it, so replaying that batch is a no-op.
    """
    spark = batch_df.sparkSession
    journal = Journal(batch_df.sparkSession, f"{path}/_journal")
    journal.finish_interrupted()
    # The collect is bounded by the number of partitions this batch writes.
    partition_expr = f"concat_ws('/', {', '.join(partitions)})"
    partition_filter = is_in(
        partition_expr,
        (row[0] for row in batch_df.selectExpr(partition_expr).distinct().collect()),
    )
    schema = batch_df.withColumn("batch_id", F.lit(batch_id)).schema

    def read_state() -> DataFrame:
        return read_table(spark, path, schema).where(partition_filter)

    state_df = read_state()
    if state_df.where(f"batch_id = {batch_id}").isEmpty():
        merged_df = merge_fn(batch_df.unionByName(state_df.drop("batch_id")))
        journal.rewrite(
            path,
            merged_df.withColumn("batch_id", F.lit(batch_id)).to(schema.toNullable()),
            partitions,
        )
    return read_state().drop("batch_id")

"""Deduplicate a stream of payments, with no limit on how late a duplicate can arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dailylake.operators.versions import nullify_non_finite
from dailylake.schemas import DECLARED_SCHEMAS, to_struct_type
from dailylake.streaming.sinks import append_batch, output_path, write_foreach_batch

DISTINCT_PAYMENTS = to_struct_type(
    {**DECLARED_SCHEMAS["payments"], "first_ingest_date": "date"}
)


def drop_resent_payments(payments: DataFrame, folder: str) -> DataStreamWriter:
    """Append the first occurrence of each distinct payment row to a table with the `DISTINCT_PAYMENTS` schema.

    `dropDuplicates` would keep an arbitrary duplicate within a batch and shuffle all duplicates to
    one task. An aggregation keeps the earliest and combines duplicates before the shuffle. It emits
    every row that a batch updates, so the output is filtered to rows not seen in an earlier batch.
    """
    deduplicated_df = (
        nullify_non_finite(payments)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*DECLARED_SCHEMAS["payments"])
        .agg(
            F.expr("min(ingest_date) AS first_ingest_date"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .where("is_new")
        .drop("is_new")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, output_path(folder), batch_id)

    return write_foreach_batch(deduplicated_df, folder, process_batch).outputMode(
        "update"
    )

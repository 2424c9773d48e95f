"""Upsert jobs that maintain one current row per order and per channel.

Merging takes a maximum per key, so it is idempotent and batches can be applied in any order.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dailylake.functions.sql import is_in
from dailylake.operators.versions import latest_rows
from dailylake.plans.channels import merge_sightings, to_channel_records
from dailylake.runtime import run_concurrently
from dailylake.schemas import DECLARED_SCHEMAS, landed_schema, to_struct_type
from dailylake.sources.files import appending, glob_paths, read_table, replacing
from dailylake.sources.journal import Journal
from dailylake.sources.landing import repartition_by_ingest_date

# Compact a bucket once this fraction of its rows is pending.
_MAX_PENDING_RATIO = 0.25


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read Parquet table that `merge` deduplicates to one row per integer `key`.

    Key ranges are assigned round-robin to a fixed number of bucket partitions. Batches are appended
    as `pending` rows and merged at read time, so write cost scales with batch size rather than
    table size. Buckets with many pending rows are compacted through a journal.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    merge: Callable[[DataFrame], DataFrame]
    keys_per_range: int = 4_000_000
    buckets: int = 1024

    def read(self) -> DataFrame:
        stored_rows = self._stored()
        pending_buckets = stored_rows.where("pending").select("bucket").distinct()
        needs_merge = is_in("bucket", (row.bucket for row in pending_buckets.collect()))
        return (
            stored_rows.where(f"NOT {needs_merge}")
            .select(*self.schema.names)
            .union(self._merged(stored_rows.where(needs_merge)))
        )

    def upsert(self, batch: DataFrame) -> None:
        journal = Journal(self.spark, f"{self.path}/_journal")
        journal.finish_interrupted()
        bucket_expr = (
            f"int(pmod({self.key} DIV {self.keys_per_range}, {self.buckets})) AS bucket"
        )
        existing_buckets = [
            int(folder.rpartition("=")[2])
            for folder in glob_paths(self.spark, f"{self.path}/bucket=*")
        ]
        new_rows = (
            self._merged(batch)
            .selectExpr("*", bucket_expr)
            .selectExpr("*", f"{is_in('bucket', existing_buckets)} AS pending")
        )
        appending(new_rows.hint("rebalance", "bucket"), "bucket").save(self.path)
        stored_rows = self._stored().where(is_in("bucket", existing_buckets))
        pending_ratios = stored_rows.groupBy("bucket").agg(
            F.expr("avg(int(pending)) AS share")
        )
        if buckets_to_compact := [
            row.bucket
            for row in pending_ratios.where(f"share >= {_MAX_PENDING_RATIO}").collect()
        ]:
            compacted_rows = self._merged(
                stored_rows.where(is_in("bucket", buckets_to_compact))
            )
            journal.rewrite(
                self.path,
                compacted_rows.selectExpr("*", bucket_expr, "false AS pending"),
                ["bucket"],
            )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(
            df.where(f"{self.key} IS NOT NULL").select(*self.schema.names)
        ).select(*self.schema.names)

    def _stored(self) -> DataFrame:
        schema = StructType(
            [*self.schema, *to_struct_type({"pending": "boolean", "bucket": "int"})]
        )
        return read_table(self.spark, self.path, schema)


def get_orders_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table that `upsert_orders` maintains in `folder`."""
    merge = partial(latest_rows, key="order_id")
    return UpsertTable(
        spark, f"{folder}/current", landed_schema("orders"), "order_id", merge
    )


def upsert_orders(drops: DataFrame, folder: str) -> None:
    """Upsert complete order drops into `<folder>/current`; rows with a null ID go to `<folder>/without_id`."""
    spark = drops.sparkSession
    null_id_writer = replacing(
        repartition_by_ingest_date(drops.where("order_id IS NULL")), "ingest_date"
    )
    run_concurrently(
        spark,
        [
            partial(get_orders_table(spark, folder).upsert, drops),
            partial(null_id_writer.save, f"{folder}/without_id"),
        ],
    )


def get_channels_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table that `upsert_channels` maintains in `folder`."""
    schema = to_struct_type(
        {**DECLARED_SCHEMAS["channels"], "first_seen": "date", "last_seen": "date"}
    )
    return UpsertTable(spark, folder, schema, "channel_id", merge_sightings, buckets=1)


def upsert_channels(drops: DataFrame, folder: str) -> None:
    """Upsert channel drops into the channels table."""
    get_channels_table(drops.sparkSession, folder).upsert(to_channel_records(drops))

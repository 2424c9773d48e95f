"""Match orders with the deliveries and payments that arrive within a week of them.

A stream-stream join pins each key to one state partition for the life of its checkpoint, so a key
that becomes skewed later cannot be split. Instead, the two streams are unioned. Each micro-batch is
staged by ingest date and joined with neighbouring dates using the library's batch joins, which
detect hot keys on every run. A batch reads two weeks of rows, regardless of history size.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dailylake.functions.numbers import finite_or_null
from dailylake.operators.skew import lookup_join, salted_join
from dailylake.plans.facts import DELIVERED, DISTANCE_COLUMN, FINISHED, PAID
from dailylake.schemas import to_struct_type
from dailylake.sources.files import glob_paths, create_empty_df
from dailylake.streaming.sinks import append_batch, output_path, write_foreach_batch

WAIT_DAYS = 7

MATCHES = to_struct_type(
    {
        "order_id": "bigint",
        "delivery_id": "bigint",
        "delivery_order_id": "bigint",
        "order_ingest_date": "date",
        "wait_days": "int",
        "order_amount": "double",
        DISTANCE_COLUMN: "double",
    }
)

ALERTS = to_struct_type(
    {
        "order_id": "bigint",
        "payment_order_id": "bigint",
        "order_amount": "double",
        "ingest_date": "date",
        "deadline": "date",
    }
)


def match_deliveries(
    orders: DataFrame, deliveries: DataFrame, folder: str
) -> DataStreamWriter:
    """Join finished orders to completed deliveries and append the pairs to a table with the `MATCHES` schema."""
    join_key = "delivery_order_id"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals = _Arrivals.filed(batch_df.where("counts"), folder, batch_id)
        window_days = _expand_to_match_window(arrivals.new_days())
        orders_df = arrivals.read("order", window_days).selectExpr(
            "order_id",
            join_key,
            "order_amount",
            "ingest_date AS order_ingest_date",
            "batch_id AS order_batch",
        )
        deliveries_df = arrivals.read("partner", window_days).select(
            "delivery_id", join_key, DISTANCE_COLUMN, "ingest_date", "batch_id"
        )
        joined_df = salted_join(orders_df, deliveries_df, join_key).withColumn(
            "wait_days", F.datediff("ingest_date", "order_ingest_date")
        )
        new_matches_df = joined_df.where(
            f"greatest(order_batch, batch_id) = {batch_id} AND abs(wait_days) <= {WAIT_DAYS}"
        )
        new_matches_df = new_matches_df.withColumns(
            {
                name: F.expr(finite_or_null(name))
                for name in ("order_amount", DISTANCE_COLUMN)
            }
        )
        append_batch(
            new_matches_df.select(*MATCHES.names), output_path(folder), batch_id
        )

    streams = (
        orders.selectExpr(
            "order_id", join_key, "order_amount", "ingest_date", f"{FINISHED} AS counts"
        ),
        deliveries.selectExpr(
            "delivery_id",
            join_key,
            DISTANCE_COLUMN,
            "ingest_date",
            f"{DELIVERED} AS counts",
        ),
    )
    return write_foreach_batch(_union_sides(*streams), folder, process_batch)


def alert_unpaid_orders(
    orders: DataFrame, payments: DataFrame, folder: str
) -> DataStreamWriter:
    """Append finished orders with no paid payment in the match window to a table with the `ALERTS` schema.

    An alert is emitted once both streams, which must be ordered by ingest date, have passed the
    order's deadline. Rows of any status advance a stream's watermark.
    """
    join_key = "payment_order_id"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals = _Arrivals.filed(batch_df, folder, batch_id)
        previous_watermark = arrivals.horizon(batch_id - 1)
        watermark = arrivals.horizon(batch_id)
        expired_days = {
            day
            for _, day, _ in arrivals.folders
            if previous_watermark <= day + timedelta(WAIT_DAYS) < watermark
        }
        paid_df = (
            arrivals.read("partner", _expand_to_match_window(expired_days))
            .groupBy(join_key)
            .agg(F.expr("collect_set(ingest_date) AS paid"))
        )
        paid_in_window = (
            f"exists(paid, day -> abs(datediff(day, ingest_date)) <= {WAIT_DAYS})"
        )
        # Without the hint, Spark sizes `paid_df` by its compressed files and broadcasts millions of ids via the driver.
        unpaid_df = lookup_join(
            arrivals.read("order", expired_days),
            paid_df.hint("merge"),
            [join_key],
            "left",
        ).where(f"{paid_in_window} IS NOT TRUE")
        deadline = F.date_add("ingest_date", WAIT_DAYS)
        alerts_df = unpaid_df.withColumns(
            {
                "order_amount": F.expr(finite_or_null("order_amount")),
                "deadline": deadline,
            }
        )
        append_batch(alerts_df.select(*ALERTS.names), output_path(folder), batch_id)

    streams = (
        orders.selectExpr(
            "order_id", join_key, "order_amount", "ingest_date", f"{FINISHED} AS counts"
        ),
        payments.selectExpr(join_key, "ingest_date", f"{PAID} AS counts"),
    )
    return write_foreach_batch(_union_sides(*streams), folder, process_batch)


@dataclass(frozen=True)
class _Arrivals:
    """The staging table for both streams. `folders` lists its partitions as (side, ingest date, batch id)."""

    batch: DataFrame
    batch_id: int
    path: str
    folders: list[tuple[str, date, int]]

    @classmethod
    def filed(cls, batch_df: DataFrame, folder: str, batch_id: int) -> "_Arrivals":
        path = f"{folder}/arrivals"
        append_batch(
            batch_df.hint("rebalance", "side", "ingest_date"),
            path,
            batch_id,
            "side",
            "ingest_date",
        )
        partition_paths = glob_paths(
            batch_df.sparkSession, f"{path}/side=*/ingest_date=*/batch_id=*"
        )
        partition_values = (
            [segment.partition("=")[2] for segment in partition_path.split("/")[-3:]]
            for partition_path in partition_paths
        )
        return cls(
            batch_df,
            batch_id,
            path,
            [
                (side, date.fromisoformat(day), int(n))
                for side, day, n in partition_values
            ],
        )

    def new_days(self) -> set[date]:
        return {day for _, day, batch_id in self.folders if batch_id == self.batch_id}

    def horizon(self, last_batch_id: int) -> date:
        """Return the watermark as of `last_batch_id`: the earlier of the two streams' latest ingest dates."""
        partitions = [
            (side, day)
            for side, day, batch_id in self.folders
            if batch_id <= last_batch_id
        ]
        return min(
            max((day for side, day in partitions if side == name), default=date.min)
            for name in ("order", "partner")
        )

    def read(self, side: str, days: set[date]) -> DataFrame:
        """Return the rows where `counts` is true, reading only the partitions for `side` and `days`."""
        spark = self.batch.sparkSession
        schema = StructType(
            [*self.batch.schema, *to_struct_type({"batch_id": "bigint"})]
        )
        paths = {
            f"{self.path}/side={side}/ingest_date={day}"
            for s, day, _ in self.folders
            if s == side and day in days
        }
        reader = spark.read.schema(schema).option("basePath", self.path)
        return (
            reader.parquet(*paths) if paths else create_empty_df(spark, schema)
        ).where("counts")


def _union_sides(orders: DataFrame, other_df: DataFrame) -> DataFrame:
    return orders.selectExpr("*", "'order' AS side").unionByName(
        other_df.selectExpr("*", "'partner' AS side"), allowMissingColumns=True
    )


def _expand_to_match_window(days: Iterable[date]) -> set[date]:
    return {
        day + timedelta(offset)
        for day in days
        for offset in range(-WAIT_DAYS, WAIT_DAYS + 1)
    }

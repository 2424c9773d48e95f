"""Distributed running totals and row numbers for windows too large for a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.sql import identifier, quote_identifiers, format_literals
from dailylake.runtime import materialize, estimate_task_count


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    amount: str,
    *,
    slices: int = 0,
) -> DataFrame:
    """Add each group's `total` of `amount` and its `running` sum, ordered by `order_col` ascending.

    By default, one task sorts each group. If `slices` is set, rows are split into that many
    range partitions and summed in parallel; only the subtotals are combined in one task.
    """
    if not slices:
        return df.selectExpr("*", *_window_sums(amount, group_cols, order_col))
    partition_cols = [*group_cols, "slice"]
    partitioned = materialize(
        df.repartitionByRange(slices, *group_cols, order_col).selectExpr(
            "*", "spark_partition_id() AS slice"
        )
    ).selectExpr("*", f"struct({quote_identifiers(partition_cols)}) AS place")
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(F.expr(f"sum({amount}) AS in_slice"))
        .selectExpr("*", *_window_sums("in_slice", group_cols, "slice"))
        .selectExpr(
            f"struct({quote_identifiers(partition_cols)}) AS place",
            "running - in_slice AS before",
            "total",
        )
    )
    window = (
        f"PARTITION BY place ORDER BY {identifier(order_col)} ROWS UNBOUNDED PRECEDING"
    )
    return partitioned.join(offsets, "place").selectExpr(
        *map(identifier, df.columns),
        f"before + sum({amount}) OVER ({window}) AS running",
        "total",
    )


def with_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by the unique key `order_cols`.

    Range partitions are numbered in parallel; only one summary row per partition is collected.
    """
    df = materialize(df)
    num_partitions = estimate_task_count(df.sparkSession, df.count())
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *order_cols)
        .sortWithinPartitions(*order_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS serial",
        )
    )
    stats = {
        row[0]: row[1:]
        for row in partitioned.groupBy("slice")
        .agg(F.count("*"), F.min("serial"))
        .collect()
    }
    sizes, first_ids = zip(
        *(stats.get(index, (0, 0)) for index in range(max(stats, default=0) + 1))
    )
    offsets = [
        start - first_id
        for start, first_id in zip(accumulate(sizes, initial=1), first_ids)
    ]
    return partitioned.selectExpr(
        *map(identifier, df.columns),
        f"serial + array({format_literals(offsets)})[slice] AS {identifier(output_col)}",
    )


def _window_sums(amount: str, group_cols: Sequence[str], order_col: str) -> list[str]:
    window = f"""PARTITION BY {quote_identifiers(group_cols)} ORDER BY {identifier(order_col)}
                 ROWS BETWEEN UNBOUNDED PRECEDING"""
    return [
        f"sum({amount}) OVER ({window} AND CURRENT ROW) AS running",
        f"sum({amount}) OVER ({window} AND UNBOUNDED FOLLOWING) AS total",
    ]

"""Prune a large history table to the key ranges that can match a small set of recent rows.

IDs increase monotonically, so recent rows fall into a few narrow ranges. Parquet stores
min/max statistics per row group, so pushing down a filter on those ranges lets the scan skip
the other row groups. Unlike a broadcast or a Bloom filter, this scales to any number of IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.sql import identifier
from dailylake.runtime import get_default_parallelism

MAX_RANGES = 32

# Bucket width as a fraction of its distance from the first key. Any set of 64-bit keys needs under 100,000 buckets.
_CELL_WIDTH = 0.001

# For scans of up to this many task waves, a full scan is cheaper than computing the key ranges.
_CHEAP_WAVES = 2


def worth_pruning(history_df: DataFrame) -> bool:
    return history_df.rdd.getNumPartitions() > _CHEAP_WAVES * get_default_parallelism(
        history_df.sparkSession
    )


def prune_by_key_ranges(
    history_df: DataFrame, recent_df: DataFrame, key: str
) -> DataFrame:
    """Filter the table scan `history_df` to a superset of the rows whose integer `key` appears in `recent_df`."""
    if not worth_pruning(history_df):
        return history_df
    predicates = (
        f"{identifier(key)} BETWEEN {low} AND {high}"
        for low, high in compute_key_ranges(recent_df, key)
    )
    return history_df.where(" OR ".join(predicates) or "false")


def compute_key_ranges(rows: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return at most `MAX_RANGES` ranges that cover all values of `key` and exclude the widest gaps.

    Keys are grouped into log-scale buckets by their distance from the first key found. This keeps
    every bucket narrow relative to the overall key span, without an extra pass to measure that span.
    """
    keys_df = rows.selectExpr(f"bigint({identifier(key)}) AS key").dropna()
    first_row = keys_df.first()
    if first_row is None:
        return []
    distance = F.col("key").cast("double") - float(first_row.key)
    bucket = F.floor(F.signum(distance) * F.log1p(F.abs(distance)) / _CELL_WIDTH)
    bucket_bounds = keys_df.groupBy(bucket).agg(F.min("key"), F.max("key")).collect()
    _, lows, highs = zip(*sorted(bucket_bounds))
    gap_indices = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    starts = [0, *sorted(gap_indices[: MAX_RANGES - 1])]
    return [
        (lows[start], highs[end - 1])
        for start, end in zip(starts, [*starts[1:], len(lows)])
    ]

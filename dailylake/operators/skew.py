"""Skew-aware joins that stay parallel when a few hot keys account for a large share of the rows.

These helpers only affect how rows are partitioned. They never change the join result.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.sql import identifier, quote_identifiers, is_in
from dailylake.runtime import get_shuffle_partitions

BROADCAST_ROWS = 200_000

# Maximum input rows or output pairs that one key may contribute to a task before it is salted.
WORK_PER_SALT = 25_000
MAX_HEAVY_KEYS = 1000

# Maximum fan-out (pairs per input row) at which a direct join is cheaper than counting matches first.
TOLERATED_FAN_OUT = 4

# Hot keys are detectable in a 1% sample, so finding them requires very little shuffle.
# Fewer than `_CHANCE_PAIRS` pairs in the sample may be sampling noise.
_PROBE_STEP = 100
_CHANCE_PAIRS = 100


@dataclass(frozen=True)
class JoinProfile:
    """Skew and fan-out statistics for an equi-join.

    `heavy` maps each hot key to its left and right row counts.
    `fans_out` is true if the remaining keys together produce several times more pairs than input rows.
    """

    heavy: Mapping[int, tuple[int, int]] = field(default_factory=dict)
    fans_out: bool = False
    max_salts: int = 64

    @property
    def crowded(self) -> list[int]:
        """Many-to-many hot keys, whose output pairs outnumber their input rows."""
        return [
            key
            for key, row_counts in self.heavy.items()
            if min(row_counts) > TOLERATED_FAN_OUT
        ]

    @property
    def multiplies(self) -> bool:
        """Whether a plain join would produce far more output pairs than input rows."""
        return self.fans_out or bool(self.crowded)

    def salts(self, key: int) -> int:
        """Return the salt count for a hot key, using capped powers of two so that few distinct counts occur."""
        left_count, right_count = self.heavy[key]
        required_salts = (
            max(left_count * right_count, left_count + right_count) // WORK_PER_SALT
        )
        return min(1 << required_salts.bit_length(), self.max_salts)


def profile_join(left: DataFrame, right: DataFrame, key: str) -> JoinProfile:
    """Detect hot values of the integer join key `key` and compute their exact row counts.

    Candidates come from a sample of the keys. A hot key that the sample misses is joined without salting.
    """
    keys_df = (
        left.selectExpr(f"{identifier(key)} AS key", "1 AS m", "0 AS n")
        .union(right.selectExpr(identifier(key), "0", "1"))
        .where("key IS NOT NULL")
    )
    count_aggs = [F.expr("sum(m) AS m"), F.expr("sum(n) AS n")]
    is_candidate = (
        f"m + n > {WORK_PER_SALT // _PROBE_STEP} OR double(m) * n > {_CHANCE_PAIRS}"
    )
    # Collect one null-key row that aggregates all non-candidate keys, followed by the largest candidates.
    sample_stats = (
        keys_df.sample(1 / _PROBE_STEP, seed=0)
        .groupBy("key")
        .agg(*count_aggs)
        .groupBy(F.expr(f"CASE WHEN {is_candidate} THEN key END AS key"))
        .agg(F.expr("sum(m + n) AS rows"), F.expr("sum(double(m) * n) AS pairs"))
        .orderBy(F.expr("key IS NOT NULL"), F.expr("-(rows + pairs)"))
        .take(MAX_HEAVY_KEYS + 1)
    )
    fans_out = len(sample_stats) > MAX_HEAVY_KEYS or any(
        (row.pairs - _CHANCE_PAIRS) * _PROBE_STEP > TOLERATED_FAN_OUT * row.rows
        for row in sample_stats
        if row.key is None
    )
    candidates = [row.key for row in sample_stats if row.key is not None]
    key_counts = (
        keys_df.where(is_in("key", candidates))
        .groupBy("key")
        .agg(*count_aggs)
        .collect()
        if candidates
        else []
    )
    return JoinProfile(
        {row.key: (row.m, row.n) for row in key_counts},
        fans_out,
        8 * get_shuffle_partitions(left.sparkSession),
    )


def with_salt(
    rows: DataFrame,
    key: str,
    profile: JoinProfile,
    split: Sequence[int] = (),
    copy: Sequence[int] = (),
) -> DataFrame:
    """Add a `salt` column: rows of `split` keys get one salt each, and rows of `copy` keys are replicated per salt.

    The salt is a hash of the row and its partition ID. This also distributes exact duplicates,
    and is deterministic, so a retried task assigns every row the same salt.
    """

    def build_salt_count_expr(keys: Sequence[int]) -> str:
        keys_by_salt_count = defaultdict(list)
        for value in keys:
            keys_by_salt_count[profile.salts(value)].append(value)
        cases = " ".join(
            f"WHEN {is_in(identifier(key), v)} THEN {n}"
            for n, v in keys_by_salt_count.items()
        )
        return f"CASE {cases} ELSE 1 END" if cases else "1"

    salt_expr = (
        f"int(pmod(xxhash64(spark_partition_id(), {quote_identifiers(rows.columns)}), {build_salt_count_expr(split)}))"
        if split
        else "0"
    )
    if not copy:
        return rows.selectExpr("*", f"{salt_expr} AS salt")
    salt_array_expr = f"if({is_in(identifier(key), copy)}, sequence(0, {build_salt_count_expr(copy)} - 1), array({salt_expr}))"
    return rows.selectExpr("*", f"explode({salt_array_expr}) AS salt")


def salt_both(
    left: DataFrame, right: DataFrame, key: str, profile: JoinProfile
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of an inner join, splitting each hot key on its larger side and replicating the other."""
    left_heavy_keys = [value for value, (m, n) in profile.heavy.items() if m >= n]
    right_heavy_keys = [value for value, (m, n) in profile.heavy.items() if m < n]
    return (
        with_salt(left, key, profile, split=left_heavy_keys, copy=right_heavy_keys),
        with_salt(right, key, profile, split=right_heavy_keys, copy=left_heavy_keys),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    also_on: Sequence[str] = (),
    profile: JoinProfile | None = None,
) -> DataFrame:
    """Inner join two large tables, salting the hot keys of either side to distribute them across tasks."""
    profile = profile or profile_join(left, right, key)
    if not profile.heavy:
        # Force a sort-merge join: a broadcast would limit parallelism to the tasks that scan the other side.
        return left.join(right.hint("merge"), [key, *also_on])
    return join_on_salt(
        *salt_both(left, right, key, profile),
        [key, *also_on],
        profile,
        profile.multiplies,
    )


def join_on_salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    profile: JoinProfile,
    multiplies: bool,
) -> DataFrame:
    """Join salted DataFrames, repartitioning if the join `multiplies` rows, since Spark sizes tasks by input.

    Repartitioning disables AQE skew splitting, so it is skipped when there were too many hot keys to salt.
    """
    join_keys = [*keys, "salt"]
    if multiplies and len(profile.heavy) < MAX_HEAVY_KEYS:
        left, right = (
            df.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
            for df in (left, right)
        )
    return left.join(right.hint("merge"), join_keys).drop("salt")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a lookup `table` with one or a few rows per key.

    Spark broadcasts `table` if its measured size is small enough. Otherwise AQE splits skewed
    partitions, but only if both sides read directly from a shuffle, which is not the case for a
    table just aggregated on the same keys. Wrapping its keys in a no-op expression forces that shuffle.
    Rows with a null ID never match; left and anti joins distribute them across partitions to avoid skew.
    """
    key_aliases = {f"looked_up_{i}": identifier(key) for i, key in enumerate(keys)}
    table = table.selectExpr(
        *(f"greatest({key}, {key}) AS {alias}" for alias, key in key_aliases.items()),
        *(identifier(name) for name in table.columns if name not in keys),
    )
    conditions = [f"{key} = {alias}" for alias, key in key_aliases.items()]
    if (
        how in ("left", "anti")
        and dict(rows.dtypes)[keys[0]] == "bigint"
        and rows.schema[keys[0]].nullable
    ):
        rows = rows.selectExpr(
            "*", f"coalesce({identifier(keys[0])}, spark_partition_id()) AS spread_key"
        )
        conditions[0] = (
            f"spread_key = looked_up_0 AND {identifier(keys[0])} IS NOT NULL"
        )
    return rows.join(table, F.expr(" AND ".join(conditions)), how).drop(
        *key_aliases, "spread_key"
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add group-level aggregates to every row, as a skew-resistant alternative to a window function.

    Each aggregate is a pair of a function (`min`, `max` or `sum`) and an expression. Groups are salted by a hash
    of the `salt_by` column and pre-aggregated, so the window sees only one row per salt. Keys must not be null.
    """
    salted_keys = [*map(identifier, keys), "group_part"]
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.selectExpr(
        "*", f"int(pmod(xxhash64({identifier(salt_by)}), {num_salts})) AS group_part"
    )
    group_window = f"OVER (PARTITION BY {quote_identifiers(keys)})"
    totals_df = (
        salted_df.groupBy(*salted_keys)
        .agg(
            *(
                F.expr(f"{agg_func}({expr}) AS {name}")
                for name, (agg_func, expr) in aggregates.items()
            )
        )
        .selectExpr(
            *salted_keys,
            *(
                f"{agg_func}({name}) {group_window} AS {name}"
                for name, (agg_func, _) in aggregates.items()
            ),
        )
    )
    return salted_df.join(totals_df, [*keys, "group_part"]).drop("group_part")


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if `row_count` is at most `BROADCAST_ROWS`."""
    return F.broadcast(table) if row_count <= BROADCAST_ROWS else table

"""Mix sources to target weights using balanced sampling (the cube method).

A source's sampling rate is its target divided by its size. The integer part of the rate is the
guaranteed number of copies of each document, and the fractional part is the inclusion probability
of one extra copy. The flight phase runs a random walk on these probabilities in the null space of
two balancing constraints, the source's word count and document count, until all but a few are 0
or 1. The landing phase resolves the rest, which are few enough to enumerate every rounding
(Deville and Tillé, "Efficient balanced sampling: the cube method", Biometrika 2004).

Large sources run the flight phase in shards. Undecided rows are merged and processed again, so the
landing phase runs once per source regardless of its size, and no task holds more than one shard.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.sql import identifier
from dailylake.llm.blocks import prepare_workers
from dailylake.operators.skew import broadcast_if_small, lookup_join
from dailylake.runtime import store, tidy

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The flight phase leaves at most this many undecided documents, giving 2 ** 14 possible roundings.
LANDING_SIZE = 14

_TOLERANCE = 1e-9


def count_words(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (word count) for each row, materialized for reuse."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return store(docs.select("doc_id", "source", word_count.alias("size")), "sizes")


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Compute `source_size`, `source_rows` and `target` per source from `weights` (`source`, `weight`).

    A budget of `share` times the corpus size is allocated by weight. Each target is capped at
    `max_repeats` times the source size, and the excess is redistributed by weight to sources below
    their cap. Null is treated as a regular source. Sources without a positive weight get a target
    of 0; multiple weights for the same source are summed.
    """
    totals = sizes.groupBy("source").agg(
        F.expr("sum(size) AS source_size"), F.expr("count(*) AS source_rows")
    )
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.expr("sum(double(weight))"))
        .toDF("named", "weight")
    )
    sources = (
        totals.join(weights, F.expr("source <=> named"), "left")
        .drop("named")
        .fillna({"weight": 0.0})
    )
    sources = store(
        sources.withColumn("cap", F.col("source_size") * float(max_repeats)), "sources"
    )
    # `scale` is the target per unit of weight. It increases monotonically as sources reach their caps.
    scale = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * scale
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        next_scale = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-15):
            break
        scale = next_scale
    return sources.select(
        "source",
        "source_size",
        "source_rows",
        F.least("cap", F.col("weight") * scale).alias("target"),
    )


@tidy
def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    shard_rows: int = 4096,
) -> DataFrame:
    """Compute how many `copies` of each row of `sizes` (see `count_words`) to include in the mix.

    Returns `doc_id`, `source`, `size`, `source_size`, `target` (see `compute_source_targets`),
    `copies` and `taken` (total words across the copies) for each row. `copies` is the source's
    sampling rate rounded up or down, even for documents with no words; a source with no words gets
    no copies. Duplicate rows are sampled individually. The result is deterministic for the same
    rows and `seed`, regardless of partitioning.
    """
    if shard_rows < 4 * LANDING_SIZE:
        raise ValueError(f"shards need at least {4 * LANDING_SIZE} rows")
    prepare_workers(sizes.sparkSession)
    sizes = sizes.selectExpr("doc_id", "source", "bigint(coalesce(size, 0)) AS size")
    # Wrap the join key in a struct to make the join null-safe.
    targets = compute_source_targets(sizes, weights, share, max_repeats).withColumn(
        "source", F.struct("source")
    )
    source_count, max_rows = targets.selectExpr(
        "count(*)", "coalesce(max(source_rows), 0)"
    ).first()
    pending = lookup_join(
        sizes.withColumn("source", F.struct("source")),
        broadcast_if_small(targets, source_count),
        ["source"],
    )
    rate_expr = (
        f"least(coalesce(try_divide(target, source_size), 0), {max_repeats}) AS copies"
    )
    pending = pending.selectExpr(
        "doc_id",
        "source.source",
        "size",
        "source_size",
        "target",
        "source_rows AS undecided",
        rate_expr,
    )

    decided = []
    while max_rows > shard_rows:
        sampled = store(
            _run_sharded_flight_phase(pending, shard_rows, seed, len(decided)), "flown"
        )
        decided.append(sampled.where("copies = floor(copies)"))
        pending = sampled.where("copies <> floor(copies)")
        max_rows = -(-max_rows // shard_rows) * LANDING_SIZE
    plan = reduce(
        lambda a, b: a.unionByName(b),
        decided,
        _run_sharded_flight_phase(pending, shard_rows, seed, len(decided)),
    )
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "int(copies) AS copies",
        "int(copies) * size AS taken",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its number of copies in `plan`, preserving all columns.

    Rows with the same `doc_id` and `source` are indistinguishable and get the rounded mean of their copies.
    """
    copy_counts = plan.groupBy("doc_id", F.expr("xxhash64(source) AS source"))
    copy_counts = store(
        copy_counts.agg(F.expr("int(round(avg(copies))) AS copies")).where(
            "copies > 0"
        ),
        "taken",
    )
    copy_counts = broadcast_if_small(copy_counts, copy_counts.count())
    packed = docs.select(F.struct(*map(identifier, docs.columns)).alias("row"))
    joined = packed.join(
        copy_counts, F.expr("row.doc_id <=> doc_id AND xxhash64(row.source) = source")
    )
    return joined.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    leave: int = LANDING_SIZE,
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most `leave` (minimum 2) remain fractional.

    Preserves their sum, their sum weighted by `sizes`, and the expected value of each. Any three
    documents have a direction that changes neither sum. Each iteration moves all triples forward
    or backward along their direction to the nearest face of the cube, which decides at least one
    document per triple.
    """
    probs = _snap_to_integers(probs)
    while len(undecided := np.flatnonzero(probs % 1)) > leave:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - leave)
        ].reshape(-1, 3)
        directions = np.cross(np.ones(3), sizes[triples])
        directions[~directions.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        with np.errstate(divide="ignore"):
            step_up = (
                np.where(directions > 0, 1 - current, current) / abs(directions)
            ).min(axis=1)
            step_down = (
                np.where(directions > 0, current, 1 - current) / abs(directions)
            ).min(axis=1)
        steps = np.where(
            rng.random(len(triples)) * (step_up + step_down) < step_down,
            step_up,
            -step_down,
        )
        probs[triples] = _snap_to_integers(current + steps[:, None] * directions)
    return probs


def land(probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Run the landing phase: round the remaining fractional probabilities with minimal imbalance.

    The word count takes priority over the document count. Near ties are broken by sampling a
    rounding in proportion to its likelihood.
    """
    undecided = np.flatnonzero(probs % 1)
    undecided_probs = probs[undecided]
    sizes = sizes[undecided]
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    median_size = max(np.median(sizes), 1) if len(sizes) else 1
    imbalance = abs((roundings - undecided_probs) @ sizes) / median_size + 0.02 * abs(
        (roundings - undecided_probs).sum(axis=1)
    )
    roundings = roundings[imbalance <= imbalance.min() + 0.02]
    likelihood = np.where(roundings, undecided_probs, 1 - undecided_probs).prod(axis=1)
    rounded = probs.copy()
    rounded[undecided] = roundings[
        rng.choice(len(roundings), p=likelihood / likelihood.sum())
    ]
    return rounded


def _snap_to_integers(probs: np.ndarray) -> np.ndarray:
    return np.where(abs(probs - probs.round()) < _TOLERANCE, probs.round(), probs)


def _run_sharded_flight_phase(
    df: DataFrame, shard_rows: int, seed: int, stage: int
) -> DataFrame:
    """Run one flight phase on each shard of each source.

    `undecided` is an upper bound on a source's row count. Sources that fit in a single shard also
    run the landing phase.
    """

    def sample_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("copies", "ascending")])
        rng = np.random.default_rng(shard["draw"][0].as_py())
        sizes, (probs, base_copies) = shard["size"].to_numpy(), np.modf(
            shard["copies"].to_numpy()
        )
        probs = run_flight_phase(probs, sizes, rng)
        if shard["shards"][0].as_py() == 1:
            probs = land(probs, sizes, rng)
        return shard.set_column(
            shard.schema.get_field_index("copies"),
            "copies",
            pa.array(base_copies + probs),
        )

    sharded = df.selectExpr(
        "*",
        f"xxhash64(doc_id, size, {seed}, {stage}) >>> 1 AS draw",
        f"ceil(undecided / {shard_rows}) AS shards",
    ).selectExpr("*", "draw % shards AS shard")
    sampled = sharded.groupBy("source", "shard").applyInArrow(
        sample_shard, sharded.schema.toNullable()
    )
    return sampled.withColumn("undecided", F.col("shards") * LANDING_SIZE).select(
        *df.columns
    )

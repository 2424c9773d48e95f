"""Tests for source mixing: target sizes against exact rational arithmetic, and the invariants of the cube method."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from dailylake.llm import mixing, queries
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, words_of

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def exact_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        scale = Fraction(
            remaining, sum(weights[source] for source in sizes.keys() - capped)
        )
        over_cap = {
            source
            for source in sizes.keys() - capped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: float(min(scale * weights[source], 3 * sizes[source]))
                for source in sizes
            }
        capped |= over_cap


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = np.append(rng.integers(0, 900, 37), [5, 5, 5])
    probabilities = rng.random(40)
    samples = np.array(
        [
            mixing.run_flight_phase(
                probabilities, sizes, np.random.default_rng(seed), leave=2
            )
            for seed in range(1000)
        ]
    )
    assert samples @ sizes == pytest.approx(np.full(1000, probabilities @ sizes))
    assert samples.sum(axis=1) == pytest.approx(np.full(1000, probabilities.sum()))
    assert np.count_nonzero(samples % 1, axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.06)


def test_sources_meet_word_and_document_targets_regardless_of_partitioning(spark):
    rng = random.Random(2)
    sources = rng.choices(
        ["hot", "Zed", "é", "𝒜", "ﬁ", None], [60, 20, 1, 9, 5, 5], k=6000
    )
    rows = [
        (i, source, int(rng.lognormvariate(5, 1.2))) for i, source in enumerate(sources)
    ] + [(-1, "mute", 0)]
    sizes_df = make_df(spark, SIZES_SCHEMA, rows)
    plan_df, repartitioned_plan_df = (
        mixing.plan_mix(df, queries.assign_cyclic_weights(sizes_df), shard_rows=256)
        for df in (sizes_df, sizes_df.repartition(5))
    )
    assert_same_rows(repartitioned_plan_df, collect_rows(plan_df))

    totals = Counter()
    for _, source, size in rows:
        totals[source] += size
    by_source_df = plan_df.groupBy("source", "source_size", "target").sum(
        "taken", "copies"
    )
    for source, source_size, target, sampled_size, copies in collect_rows(by_source_df):
        assert (source_size, target) == (
            totals[source],
            pytest.approx(exact_targets(totals)[source]),
        )
        assert sampled_size == pytest.approx(target, rel=0.002)
        assert copies == pytest.approx(
            sources.count(source) * target / max(source_size, 1), abs=4
        )
    assert plan_df.where(
        "copies > 3 OR abs(copies - try_divide(target, source_size)) >= 1"
    ).isEmpty()


def test_apply_mix_follows_plan_for_edge_case_rows(spark):
    rows = [
        *((i, "a", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *[(50, None, "x y")] * 2,
    ]
    rows += [(None, "b", "z"), (60, "c", "z")]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, source string, text string", rows)
    )
    sizes_df = mixing.count_words(docs_df)
    assert_same_rows(
        sizes_df,
        [(doc_id, source, len(words_of(text))) for doc_id, source, text in rows],
    )
    plan_df = mixing.plan_mix(
        sizes_df,
        make_df(
            spark, "source string, weight double", [("a", 1.0), (None, 1.0), ("b", 1.0)]
        ),
    )
    mixed_df = mixing.apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    copies = Counter(doc_id for doc_id, in collect_rows(mixed_df.select("doc_id")))
    assert copies == +Counter(
        dict(collect_rows(plan_df.groupBy("doc_id").sum("copies")))
    )
    assert (copies[50], copies[None], copies[60]) == (6, 3, 0)


def test_source_mix_job_covers_every_document(spark, corpus_dir, documents):
    plan_df = queries.source_mix(spark, corpus_dir)
    assert_same_rows(
        plan_df.select("doc_id", "size"),
        [(doc["doc_id"], len(words_of(doc["text"]))) for doc in documents],
    )
    source_totals = collect_rows(
        plan_df.groupBy("source", "source_size", "target").sum("taken")
    )
    targets = exact_targets({source: size for source, size, _, _ in source_totals})
    for source, _, target, sampled_size in source_totals:
        assert (target, sampled_size) == (
            pytest.approx(targets[source]),
            pytest.approx(target, rel=0.01),
        )

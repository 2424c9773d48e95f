"""Tests for exact and near-duplicate detection against a brute-force, all-pairs comparison."""

import hashlib
import random
import re
from unittest.mock import Mock

import pyarrow as pa
import pytest

from dailylake.llm import crowds, exact_dedup, queries, queries_sql
from dailylake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from dailylake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from dailylake.llm.shingles import NearDuplicateRule
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    get_final_plan,
    make_df,
    get_max_metric,
    collect_rows,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    ascii_lower,
    brute_force_near_duplicate_groups,
    random_text,
    make_corpus_with_ids,
)


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_bytes": 16, "digest_bits": 1}],
    ids=["usual", "clashing digests"],
)
def test_exact_duplicates_are_grouped_by_lowercased_text(spark, options):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
        "one. two. ",
        "two. one. ",
        "b",
        "c",
        "X",
        "x",
    ]
    rows = [*enumerate(texts), (4, "a"), (None, "a"), (None, "alone")]
    expected = []
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(group),
                doc_id == keep_id,
                hashlib.sha256(ascii_lower(text).encode()).hexdigest(),
            )
        )
    assert_same_rows(
        exact_duplicates(make_corpus_with_ids(spark, rows), **options), expected
    )


def test_chunking_is_content_defined_and_uses_no_python_udfs(spark):
    rng = random.Random(1)
    text = "".join(f"{random_text(rng, 12)}. " for _ in range(400))
    chunked_df = exact_dedup._chunk_documents(
        make_corpus(spark, [text, "a new opening. " + text]).repartition(2), 1024
    )
    (_, _, original_chunks), (_, _, shifted_chunks) = sorted(collect_rows(chunked_df))
    assert "".join(original_chunks) == text and len(original_chunks) > 15
    assert set(original_chunks[1:]) <= set(shifted_chunks)
    assert not re.search("Python|Pandas|Arrow", get_final_plan(chunked_df))


def test_dedup_preserves_columns_and_handles_empty_input(spark):
    docs_df = make_corpus_with_ids(
        spark, [(1, "A b"), (2, "a B"), (2, "a B"), (3, None), (4, ""), (None, "other")]
    )
    exact_df = drop_exact_duplicates(docs_df)
    near_df = drop_near_duplicates(docs_df)
    assert exact_df.columns == near_df.columns == docs_df.columns
    assert_same_rows(exact_df.select("doc_id"), [(2,), (4,), (None,)])
    assert_same_rows(near_df.select("doc_id"), [(1,), (3,), (4,), (None,)])
    assert (
        exact_duplicates(make_corpus(spark, [])).isEmpty()
        and find_near_duplicates(make_corpus(spark, [])).isEmpty()
    )


@pytest.mark.parametrize(
    "drop, expected",
    [
        (
            drop_exact_duplicates,
            [(5, "own"), (9, "shared"), (7, "twice"), (None, "nameless")],
        ),
        (
            drop_near_duplicates,
            [(5, "own"), (1, "shared"), (7, "twice"), (None, "nameless")],
        ),
    ],
    ids=["exact", "near"],
)
def test_dedup_keeps_one_row_per_group_with_duplicate_or_null_ids(
    spark, drop, expected
):
    rows = [
        (1, "shared"),
        (5, "shared"),
        (5, "own"),
        (9, "shared"),
        (None, "shared"),
        (7, "TWICE"),
    ]
    docs_df = make_corpus_with_ids(spark, rows + [(7, "twice"), (None, "nameless")] * 2)
    docs_df = docs_df.selectExpr("*", "map(1, 2) AS winner", "0 AS text_key")
    deduped_df = drop(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df.selectExpr("doc_id", "lower(text)"), expected)


def make_near_duplicates() -> list[str | None]:
    """Generate a large cluster near the threshold, a chain of successive edits, a shared passage, pairs and edge cases."""
    rng = random.Random(2)
    base = random_text(rng, 200)
    passage = random_text(rng, 150)
    chain = [random_text(rng, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    originals = [random_text(rng, rng.randint(1, 120)) for _ in range(40)]
    texts = [
        apply_random_edits(rng, base, rng.choice([1, 2, 3, 4, 5, 6, 9]))
        for _ in range(150)
    ]
    texts += [f"{passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(50)]
    texts += [
        *chain,
        *originals,
        *(apply_random_edits(rng, text, 1) for text in originals),
        *[base.upper()] * 30,
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "options",
    [
        {"short_list": 1000},
        {"short_list": 1, "block_shingles": 1500},
        {"short_list": 6, "block_shingles": 12_000},
    ],
    ids=["pairs only", "tiny blocks", "both"],
)
def test_near_duplicate_groups_match_brute_force(spark, options):
    texts = make_near_duplicates()
    groups_df = find_near_duplicates(
        make_corpus(spark, texts), NearDuplicateRule(3, 0.85), **options
    )
    assert_same_rows(groups_df, brute_force_near_duplicate_groups(texts, 3, "0.85"))


def test_similarity_threshold_is_inclusive_and_duplicate_rows_get_same_result(spark):
    words = [f"w{i}" for i in range(24)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:20])),
        (2, " ".join(words[:20])),
        (3, " ".join(words[5:])),
    ]
    assert_same_rows(
        find_near_duplicates(make_corpus_with_ids(spark, rows)),
        [(1, 20, 1, True), *[(2, 16, 1, False)] * 2, (3, 15, 3, True)],
    )


def test_large_near_duplicate_group_skips_cross_block_comparison(spark, monkeypatch):
    monkeypatch.setattr(crowds, "_across_blocks", None)
    rng = random.Random(3)
    base = random_text(rng, 300)
    groups_df = find_near_duplicates(
        make_corpus(spark, [apply_random_edits(rng, base, 1) for _ in range(1500)]),
        block_shingles=40_000,
    )
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, 1500)])


@pytest.mark.parametrize(
    "fewest_words", [20, 3], ids=["none linked", "the shorter ones linked"]
)
def test_templated_pages_skip_cross_block_comparison(spark, monkeypatch, fewest_words):
    monkeypatch.setattr(crowds, "_across_blocks", None)
    rng = random.Random(5)
    template = random_text(rng, 150)
    bodies = [
        [f"{page}-{word}" for word in range(rng.randint(fewest_words, 90))]
        for page in range(600)
    ]
    texts = [" ".join([template, *body]) for body in bodies]
    groups_df = find_near_duplicates(make_corpus(spark, texts), block_shingles=12_000)
    assert_same_rows(groups_df, brute_force_near_duplicate_groups(texts, 5, "0.8"))


def test_shared_shingles_are_not_exploded_per_document(spark, monkeypatch):
    store_spy = Mock(wraps=crowds.store)
    monkeypatch.setattr(crowds, "store", store_spy)
    # All nodes share a 100-shingle template. Two pairs also share a body: one within a tile and one across tiles.
    body_ids = {node: node for node in range(200)} | {4: 0, 2: 1}
    rows = [
        (node, str(node % 4), 130, [*range(-100, 0), *range(30 * n, 30 * n + 30)])
        for node, n in body_ids.items()
    ]
    nodes_df = make_df(
        spark,
        "node bigint, tile string, n_shingles bigint, shingles array<bigint>",
        rows,
    )
    postings_df = nodes_df.selectExpr("node", "0L AS entry")
    members_df = nodes_df.drop("shingles")
    candidates_df = crowds._filter_candidate_postings(
        postings_df, members_df, nodes_df.drop("tile"), NearDuplicateRule()
    )
    assert_same_rows(candidates_df.select("node"), [(0,), (1,), (2,), (4,)])
    counts_df = store_spy.call_args.args[0]
    counts_df.collect()
    assert get_max_metric(counts_df, "numOutputRows") <= 4 * 100 + 200 * 30
    assert get_max_metric(counts_df, "pythonNumRowsReceived") <= 4 * 100 + 200 * 30


def test_signature_match_rate_estimates_jaccard_similarity():
    rng = random.Random(4)
    rule = NearDuplicateRule(1, 0.8)
    words_by_pair = [[f"{pair_id}-{i}" for i in range(100)] for pair_id in range(400)]
    texts = [
        " ".join(rng.sample(subset, 90))
        for words in words_by_pair
        for subset in (words[:90], words[10:])
    ]
    signatures = (
        rule.sketch(pa.array(texts))
        .field("signature")
        .flatten()
        .to_numpy()
        .reshape(400, 2, -1)
    )
    matches = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert matches.mean() == pytest.approx(0.8 * rule.coordinates, rel=0.01)
    assert matches.var() == pytest.approx(0.16 * rule.coordinates, rel=0.25)
    assert matches.min() >= rule.matches


@pytest.mark.parametrize(
    "name", ["exact_duplicate_groups", "near_duplicate_groups", "warc_round_trip"]
)
def test_job_matches_reference_sql(spark, corpus_dir, name):
    result_df = getattr(queries, name)(spark, corpus_dir)
    with connect_duckdb(corpus_dir) as connection:
        expected = connection.sql(getattr(queries_sql, name.upper()))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())

"""Tests for closed-syncmer fingerprints against a reference implementation that checks every position."""

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dailylake.llm.fingerprints import (
    WORD_PATTERN,
    K,
    anchors,
    anchor_similarity,
    find_shared_passages,
    with_fingerprints,
)
from tests.helpers import assert_same_rows, get_final_plan, make_df, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, random_text


def spark_hash(words: list[str]) -> int:
    value = 42
    for word in words:
        value = xxh64_intdigest(word.encode(), value)
    return value - (value >> 63 << 64)


def reference_positions(text: str | None, k: int, s: int) -> list[int]:
    words = re.findall(WORD_PATTERN, text or "")
    assert "".join(words) == (text or "")
    smer_hashes = [spark_hash(words[i : i + s]) for i in range(len(words) - s + 1)]
    syncmer_starts = [
        i
        for i in range(len(words) - k + 1)
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]
    return sorted({0, *syncmer_starts, max(len(words) - k, 0)})


@pytest.mark.parametrize(("k", "s"), [(14, 2), (5, 3), (2, 1)])
def test_anchors_are_closed_syncmers_plus_first_and_last_kmers(spark, k, s):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, n_words) for n_words in (*range(1, 18), 2000)),
    ]
    positions_df = with_fingerprints(
        make_corpus(spark, texts).repartition(4), k, s
    ).select("doc_id", "anchors.position")
    assert_same_rows(
        positions_df,
        [
            (doc_id, reference_positions(text, k, s))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_fingerprints_match_for_equal_texts_and_detect_single_character_edits(spark):
    text = random_text(random.Random(2), 60)
    texts = [
        text,
        text,
        None,
        "",
        *(f"{text[:i]}#{text[i + 1 :]}" for i in range(len(text))),
    ]
    fingerprints_df = with_fingerprints(
        make_corpus(spark, texts).repartition(4)
    ).select("doc_id", "fingerprint")
    assert not re.search("Python|Pandas|Arrow", get_final_plan(fingerprints_df))
    fingerprint_by_id = dict(collect_rows(fingerprints_df))
    assert (
        fingerprint_by_id[0] == fingerprint_by_id[1]
        and fingerprint_by_id[2] == fingerprint_by_id[3]
    )
    assert len(set(fingerprint_by_id.values())) == len(texts) - 2
    assert with_fingerprints(make_corpus(spark, [])).isEmpty()


def test_locates_shared_passage_regardless_of_surrounding_text(spark):
    rng = random.Random(3)
    passage = random_text(rng, 300)
    left = f"{random_text(rng, 100)} {passage} {random_text(rng, 200)}"
    right = f"{random_text(rng, 270)} {passage} {random_text(rng, 30)}"
    rows = [(1, left, right), (2, left, random_text(rng, 600)), (3, None, "")]
    pairs_df = make_df(spark, "pair_id int, a string, b string", rows).select(
        "pair_id",
        anchors(F.col("a")).alias("anchors"),
        anchors(F.col("b")).alias("other_anchors"),
    )
    similarities = dict(
        collect_rows(
            pairs_df.select(
                "pair_id", anchor_similarity(F.col("anchors"), F.col("other_anchors"))
            )
        )
    )
    assert similarities == {1: pytest.approx(1 / 3, abs=0.07), 2: 0, 3: 1}
    [(_, start, other_start, last_start, _)] = collect_rows(
        find_shared_passages(pairs_df.where("pair_id < 3"))
    )
    assert other_start - start == 170
    assert 100 <= start < 100 + K and 400 - 2 * K < last_start <= 400 - K

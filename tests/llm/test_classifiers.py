"""Tests for the quality, language and toxicity classifiers: brute-force checks, held-out accuracy and edge cases."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from dailylake.llm import language, quality, queries, toxicity
from dailylake.llm.block_max import BlockMaxIndex
from dailylake.llm.fitting import sample_labelled_docs
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    with_conflicting_columns,
    make_corpus_with_ids,
)

EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "a")]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


def held_out(predictions_df, documents, fold, n_folds, label_col):
    """Return (label, prediction row) pairs for held-out documents, after checking that every document has a prediction."""
    rows_by_id = {row.doc_id: row for row in predictions_df.collect()}
    assert {doc_id: row.held_out for doc_id, row in rows_by_id.items()} == {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % n_folds == fold
        for doc in documents
    }
    assert all(0 <= row.score <= 1 for row in rows_by_id.values())
    pairs = [
        (doc[label_col], rows_by_id[doc["doc_id"]])
        for doc in documents
        if doc[label_col] is not None
    ]
    return [(label, row) for label, row in pairs if row.held_out]


def test_sampling_respects_limits_and_oversamples_minority_class(spark):
    docs_df = make_corpus(spark, ["x" * 68] * 1000 + ["y" * 10**5])
    labels_df = labels(
        spark, [*((i, int(i % 50 == 0)) for i in range(1001)), (None, 1), (7, None)]
    )
    sample = collect_rows(
        sample_labelled_docs(
            docs_df, labels_df, max_examples=60, max_bytes=4000
        ).select("label", "weight")
    )
    assert len(sample) == 40
    assert sum(label for label, _ in sample) > 10
    assert sum(weight for label, weight in sample if label) / 40 == pytest.approx(
        21 / 1001
    )
    assert (
        sample_labelled_docs(
            docs_df, labels_df, max_examples=10, max_bytes=10**6
        ).count()
        == 10
    )


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force(coupling):
    unary_scores = np.random.default_rng(1).normal(0, 3, 11)
    is_start = np.isin(np.arange(11), [0, 1, 4])
    labellings = np.array(list(product([0, 1], repeat=11)))
    agreements = ((labellings[:, 1:] == labellings[:, :-1]) & ~is_start[1:]).sum(axis=1)
    weights = np.exp(labellings @ unary_scores + coupling * agreements)
    marginals, expected_agreements, log_partition = quality.forward_backward(
        unary_scores, is_start, coupling
    )
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert expected_agreements == pytest.approx(weights @ agreements / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_predicts_quality_for_held_out_documents(spark, corpus_dir, documents):
    pairs = held_out(
        queries.quality_scores(spark, corpus_dir), documents, 0, 5, "quality"
    )
    assert np.mean([row.predicted for label, row in pairs if label]) >= 0.98
    assert np.mean([row.predicted for label, row in pairs if not label]) <= 0.1


def test_quality_score_weights_lines_by_length_and_handles_edge_cases(
    spark, corpus_dir, documents
):
    labels_df = queries.read(spark, corpus_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = quality.fit_quality(queries.read(spark, corpus_dir, "documents"), labels_df)
    good_line = max(
        (
            line
            for doc in documents[:50]
            if doc["quality"]
            for line in doc["text"].split("\n")
        ),
        key=len,
    )
    spam_line = "BUY!! NOW!! " * 30 + "NOW!!"
    scored_df = quality.score_quality(
        make_corpus(spark, [f"{good_line}\n\n{spam_line}"]), model
    )
    [(score, lines)] = collect_rows(
        quality.label_lines(scored_df, model).select("quality_score", "lines")
    )
    assert [(line["line"], round(line["good"])) for line in lines] == [(0, 1), (2, 0)]
    assert score == pytest.approx(
        (lines[0]["good"] * len(good_line) + lines[1]["good"] * len(spam_line))
        / len(good_line + spam_line)
    )
    scores = collect_rows(
        quality.score_quality(
            make_corpus_with_ids(spark, EDGE_CASE_ROWS), model, "score"
        ).select("text", "score")
    )
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= bool((text or "").strip()) for text, score in scores)


def test_classifiers_return_defaults_without_labels(spark):
    docs_df = make_corpus(spark, ["some text", None])
    empty_labels_df = labels(spark, [])
    scored_df = quality.score_quality(
        docs_df, quality.fit_quality(docs_df, empty_labels_df)
    )
    scored_df = toxicity.score_toxicity(
        scored_df, toxicity.fit_toxicity(docs_df, empty_labels_df)
    )
    scored_df = language.identify_languages(
        scored_df,
        language.fit_languages(docs_df.selectExpr("*", "string(NULL) AS lang")),
    )
    result_df = scored_df.select(
        "quality_score", "toxicity_score", "lang_pred", "lang_score"
    )
    assert_same_rows(result_df, [(0.5, 0.0, "und", 0.0), (0.0, 0.0, "und", 0.0)])


def test_classifiers_train_on_edge_case_rows(spark):
    docs_df = make_corpus_with_ids(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "if(doc_id % 2 = 0, 'xx', 'yy') AS lang"
    )
    labels_df = labels(
        spark, [(doc_id, i % 2) for i, (doc_id, _) in enumerate(EDGE_CASE_ROWS)]
    )
    scored_df = quality.score_quality(docs_df, quality.fit_quality(docs_df, labels_df))
    scored_df = toxicity.score_toxicity(
        scored_df, toxicity.fit_toxicity(docs_df, labels_df)
    )
    scored_df = language.identify_languages(scored_df, language.fit_languages(docs_df))
    rows = collect_rows(
        scored_df.select(
            "text", "lang_pred", "quality_score", "toxicity_score", "lang_score"
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, predicted_lang, *scores in rows:
        assert all(0 <= score <= 1 for score in scores)
        assert (predicted_lang == "und") == (not any(map(str.isalpha, text or "")))


def test_predicts_language_for_held_out_documents(spark, corpus_dir, documents):
    pairs = held_out(
        queries.language_predictions(spark, corpus_dir), documents, 1, 3, "lang"
    )
    accuracy = np.mean([label == row.lang_pred for label, row in pairs])
    assert accuracy >= 0.98
    assert np.mean([row.score for _, row in pairs]) == pytest.approx(accuracy, abs=0.02)


def test_elastic_net_produces_sparse_weights(spark, documents):
    rows = [(doc["doc_id"], doc["text"], doc["lang"]) for doc in documents[:200]]
    model = language.fit_languages(
        with_conflicting_columns(
            make_df(spark, "doc_id bigint, text string, lang string", rows)
        )
    )
    observed_features = np.unique(
        language.ngram_counts(pa.array([text for _, text, _ in rows])).features
    )
    assert (
        0
        < np.count_nonzero(model.weights)
        < len(observed_features) * len(model.languages) / 2
    )


def test_ngrams_are_counted_once_across_windows(monkeypatch):
    texts = pa.array(["Abab ab", "", random_text(random.Random(1), 50)])
    baseline = language.ngram_counts(texts)
    monkeypatch.setattr(language, "_WINDOW", 2)
    windowed = language.ngram_counts(texts)
    assert [(list(a), list(b)) for a, b in windowed.rows()] == [
        (list(a), list(b)) for a, b in baseline.rows()
    ]
    assert [counts.sum() for _, counts in baseline.rows()] == [
        3 * len(text) + 3 for text in texts.to_pylist()
    ]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, (5000, 3))
    classes = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(4 * logits, classes) == pytest.approx(4, rel=0.06)


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_block_max_index_returns_exact_nearest_neighbours(block_size):
    rng = np.random.default_rng(3)
    # Multiples of 1/8 sum without rounding error, so there are many exact ties.
    vectors = rng.integers(1, 9, (600, 30)) * (rng.random((600, 30)) < 0.1) / 8
    examples, terms = vectors[:500].nonzero()
    index = BlockMaxIndex(examples, terms, vectors[examples, terms], 30, block_size)
    for query in vectors[500:]:
        dot_products = vectors[:500] @ query
        expected = [
            example
            for example in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[example]
        ]
        neighbours, cosines = index.nearest(query.nonzero()[0], query[query > 0], 7)
        assert (list(neighbours), list(cosines)) == (
            expected,
            list(dot_products[expected]),
        )


def test_predicts_toxicity_for_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    means_by_label = {
        row[0]: row[1:]
        for row in collect_rows(
            scored_df.where("held_out").groupBy("toxic").avg("predicted", "score")
        )
    }
    assert min(means_by_label[1]) >= 0.93 and max(means_by_label[0]) <= 0.02
    in_fold = "(crc32(binary(string({}))) % 4 = 2)".format
    assert scored_df.where(
        f"held_out <> {in_fold('doc_id')} OR {in_fold('nearest_example')}"
    ).isEmpty()


def test_toxicity_discounts_benign_term_usage_and_reports_evidence(spark):
    # Placeholder insults: "grub" is always toxic, while "snot" is toxic only when it co-occurs with "grub".
    rng = random.Random(4)
    suffixes = ["grub", "Grub! snot"] * 30 + [""] * 200 + ["snot"] * 14
    docs_df = make_corpus(
        spark, [f"{random_text(rng, 30)} {suffix}" for suffix in suffixes]
    )
    model = toxicity.fit_toxicity(
        docs_df, labels(spark, [(i, int(i < 60)) for i in range(len(suffixes))])
    )
    scored_rows = sorted(
        toxicity.score_toxicity(
            make_corpus(spark, ["you GRUB, you", "snot", "hello"]), model
        ).collect()
    )
    assert [row.toxicity_score > 0.5 for row in scored_rows] == [True, False, False]
    assert [row.toxic_terms for row in scored_rows] == [["grub"], ["snot"], []]
    assert {
        (suffixes[n.doc_id], n.toxic, n.cosine > 0.9) for n in scored_rows[0].neighbours
    } == {("grub", True, True)}

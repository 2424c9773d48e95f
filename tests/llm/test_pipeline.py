"""Tests for each pipeline stage against its input, and for all jobs on empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dailylake.llm import crowds, queries
from dailylake.operators import skew
from dailylake.runtime import store
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_max_metric,
    collect_rows,
    settings,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    ascii_lower,
    brute_force_near_duplicate_groups,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_mixing import exact_targets


def count_words_by_source(docs):
    totals = Counter()
    for doc in docs:
        totals[doc.source] += len(words_of(doc.text))
    return totals


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, documents):
    docs_df = queries.read(spark, corpus_dir, "documents")
    edge_case_rows = [
        {"doc_id": 10**6 + i, "text": text, "source": "src1"}
        for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    docs_df = with_conflicting_columns(
        docs_df.union(make_df(spark, docs_df.schema, edge_case_rows)).union(
            docs_df.where("doc_id < 5")
        )
    )
    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = store(stage(spark, docs_df, corpus_dir), "stage")
        stage_outputs.append(docs_df.drop("token_ids").orderBy("doc_id").collect())
    filtered, exact_deduped, near_deduped, mixed, encoded = stage_outputs

    passed_ids = {doc.doc_id for doc in filtered}
    confusion_matrix = Counter(
        (doc["quality"], doc["doc_id"] in passed_ids) for doc in documents
    )
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        <= 2
        < confusion_matrix[0, False]
    )
    assert [doc.doc_id for doc in exact_deduped] == sorted(
        {ascii_lower(doc.text): doc.doc_id for doc in filtered}.values()
    )
    groups = brute_force_near_duplicate_groups(
        [doc.text for doc in exact_deduped], 5, "0.8"
    )
    assert {doc.doc_id for doc in near_deduped} == {
        doc.doc_id
        for doc, (*_, is_canonical) in zip(exact_deduped, groups)
        if is_canonical
    }
    assert len(filtered) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) < set(near_deduped)
    assert count_words_by_source(mixed) == pytest.approx(
        exact_targets(count_words_by_source(near_deduped)), rel=0.05
    )
    assert [(row.doc_id, row.round_trip) for row in encoded] == [
        (doc.doc_id, True) for doc in mixed
    ]


def test_rerun_without_broadcast_joins_gives_same_result(spark, data_root, monkeypatch):
    baseline_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        no_broadcast_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert baseline_df.count() > 100
    assert_same_rows(baseline_df, collect_rows(no_broadcast_df))


def test_intermediate_rows_scale_with_unique_content_of_templated_pages(
    spark, monkeypatch
):
    row_counts = []

    def store_with_metrics(df, purpose):
        if purpose == "members":
            df.collect()
            row_counts.extend(
                get_max_metric(df, name)
                for name in ("numOutputRows", "shuffleRecordsWritten")
            )
        return store(df, purpose)

    monkeypatch.setattr(crowds, "store", store_with_metrics)
    template = [f"w{word}" for word in range(400)]
    pages = [
        " ".join([*template, *(f"{page}-{word}" for word in range(60))])
        for page in range(700)
    ]
    deduped_df = corpus_pipeline.remove_near_copies(
        spark, make_corpus(spark, [*pages, f"{pages[0]} again"]), ""
    )
    assert_same_rows(deduped_df.select("doc_id"), [(page,) for page in range(700)])
    assert max(row_counts) < 700 * 100


JOBS = [
    queries.quality_scores,
    queries.warc_round_trip,
    queries.language_predictions,
    queries.source_mix,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, corpus_dir, tmp_path, job):
    for table in ("documents", "labels", "pages"):
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert job(spark, str(tmp_path)).collect() == []

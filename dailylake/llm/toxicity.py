"""Toxicity scoring by k-nearest-neighbour voting, using exact TF-IDF cosine similarity.

Over the full vocabulary, a few abusive words barely affect the similarity of two long texts, so
neighbours match on topic rather than tone. The vocabulary is therefore limited to discriminative
terms: words and prefixes that are several times as frequent in toxic documents, with statistical
significance. An extra length feature represents the rest of the text and separates incidental use
from sustained abuse. Both classes are indexed, so non-toxic uses also contribute to the vote.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.llm import blocks
from dailylake.llm.block_max import BlockMaxIndex
from dailylake.llm.fitting import sample_labelled_docs, minimize, sigmoid
from dailylake.llm.shingles import shingle_sets
from dailylake.runtime import releasing_intermediates, store

# Words longer than this also produce a prefix term, such as `moro*`.
STEM_LENGTH = 4

_BLOCK_BYTES = 4 * blocks.MEGABYTE

# A neighbour's weight is roughly halved at this cosine distance. Every query also gets a small
# non-toxic prior vote, so that a few distant neighbours cannot determine the result.
_NEAR_SIMILARITY = 0.1
_PRIOR_VOTE = 0.05

# Cap on the per-document term frequency used in feature selection.
_SIGNIFICANT_REPEATS = 3

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps all other bytes to spaces.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)]
    + [*range(128, 256)],
    np.uint8,
)

_NEIGHBOUR_SCHEMA = "struct<doc_id: long, toxic: boolean, cosine: double>"
_PREDICTION_SCHEMA = f"struct<score: double, terms: array<string>, neighbours: array<{_NEIGHBOUR_SCHEMA}>>"


@dataclass(frozen=True)
class TermSpace:
    """The TF-IDF vocabulary and its inverse document frequencies."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized TF-IDF vectors in CSR form: offsets, term ids and weights.

        A text with any vocabulary term gets a trailing log-length feature with id `len(self.terms)`.
        """
        text_ids, term_ids, counts, _ = _term_counts(texts, self.terms)
        matched_ids = np.unique(text_ids)
        ends = text_ids.searchsorted(matched_ids, "right")
        weights = np.insert(
            counts * self.idf[term_ids],
            ends,
            np.log(pc.binary_length(texts).to_numpy()[matched_ids] + 1),
        )
        text_ids = np.insert(text_ids, ends, matched_ids)
        term_ids = np.insert(term_ids, ends, len(self.terms))
        weights /= np.sqrt(np.bincount(text_ids, weights * weights))[text_ids]
        return text_ids.searchsorted(np.arange(len(texts) + 1)), term_ids, weights

    def entries(self, texts: pa.Array) -> pa.Array:
        offsets, term_ids, weights = self.vectors(texts)
        return blocks.to_list_array(
            pa.StructArray.from_arrays([term_ids, weights], ["term", "value"]), offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The indexed examples and the linear calibration that maps the k-NN vote to log-odds."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    k: int
    slope: float = 0.0
    intercept: float = -np.inf

    def vote(self, neighbour_ids: np.ndarray, cosines: np.ndarray) -> float:
        """Return the similarity-weighted fraction of neighbours that are toxic."""
        weights = cosines * _NEAR_SIMILARITY / (_NEAR_SIMILARITY + 1 - cosines)
        return weights @ self.toxic[neighbour_ids] / (weights.sum() + _PRIOR_VOTE)

    def judge(self, texts: pa.Array) -> pa.Array:
        offsets, term_ids, weights = self.space.vectors(texts)
        votes = np.zeros(len(texts))
        counts = np.zeros(len(texts), np.int64)
        results = [(np.zeros(0, np.int64), np.zeros(0))]
        for text_id in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[text_id], offsets[text_id + 1])
            results.append(
                self.index.nearest(term_ids[row_slice], weights[row_slice], self.k)
            )
            votes[text_id], counts[text_id] = self.vote(*results[-1]), len(
                results[-1][0]
            )
        neighbour_ids, cosines = map(np.concatenate, zip(*results))
        neighbours = pa.StructArray.from_arrays(
            [self.doc_ids[neighbour_ids], self.toxic[neighbour_ids], cosines],
            ["doc_id", "toxic", "cosine"],
        )
        in_vocab = term_ids < len(self.space.terms)
        fields = [
            pa.array(sigmoid(self.slope * votes + self.intercept)),
            blocks.to_list_array(
                self.space.terms.take(term_ids[in_vocab]),
                blocks.sizes_to_offsets(in_vocab)[offsets],
            ),
            blocks.to_list_array(neighbours, blocks.sizes_to_offsets(counts)),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "terms", "neighbours"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 9,
    max_examples: int = 20_000,
    max_bytes: int = 48 * blocks.MEGABYTE,
    max_terms: int = 20_000,
    min_lift: float = 4.0,
    expected_false_terms: float = 0.5,
) -> ToxicityModel:
    """Fit a k-NN model on `labels` (`doc_id`, `label`; 1 is toxic).

    Examples are drawn by `sample_labelled_docs`, limited by `max_examples` and `max_bytes`.
    The vocabulary holds the `max_terms` most significant terms that are at least `min_lift` times
    as frequent in toxic examples; about `expected_false_terms` of them may be false positives.
    Document frequencies are computed over all `docs`. Scores are calibrated on leave-one-out
    votes. If there are no toxic examples, every text scores 0.
    """
    spark = docs.sparkSession
    with releasing_intermediates(spark):
        sample = sample_labelled_docs(docs, labels, max_examples, max_bytes).withColumn(
            "toxic", F.expr("int(label) = 1")
        )
        sample = store(
            sample.withColumn(
                "family", blocks.map_text_blocks(spark, _min_hash, "long")
            ),
            "examples",
        )
        terms = _select_significant_terms(
            sample, max_terms, min_lift, expected_false_terms
        )
        space = TermSpace(terms, _inverse_document_frequencies(docs, terms))
        entries = blocks.map_text_blocks(
            spark,
            space.entries,
            "array<struct<term: long, value: double>>",
            _BLOCK_BYTES,
        )
        examples = sample.withColumn("entries", entries).drop("text")
        # Cluster examples by top-weighted term and length feature to keep the block-max bounds tight.
        top_term = "array_max(transform(slice(reverse(entries), 2, size(entries)), e -> struct(e.value, e.term))).term"
        examples = examples.selectExpr(
            "*", f"{top_term} AS lead", "try_element_at(entries, -1).value AS rest"
        ).toArrow()
    return _build_model(examples, space, k)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity_score` from 0 to 1 for the full `text`, with `toxic_terms` and `neighbours` as evidence.

    A text with no vocabulary terms, including a null or empty one, has no neighbours and gets
    the base toxicity rate of such examples. Ties between neighbours are broken deterministically,
    and identical texts get identical scores.
    """
    prediction = blocks.map_text_blocks(
        docs.sparkSession, model.judge, _PREDICTION_SCHEMA, _BLOCK_BYTES
    )
    output_fields = {
        "toxicity_score": "score",
        "toxic_terms": "terms",
        "neighbours": "neighbours",
    }
    return docs.withColumns(
        {name: prediction[field] for name, field in output_fields.items()}
    )


def _build_model(examples: pa.Table, space: TermSpace, k: int) -> ToxicityModel:
    """Index the example vectors and return the calibrated model."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("lead", "rest", "doc_id", "family")]
    )
    entries = examples["entries"].combine_chunks()
    term_ids, values = (field.to_numpy() for field in entries.flatten().flatten())
    index = BlockMaxIndex(
        entries.value_parent_indices().to_numpy(),
        term_ids,
        values,
        len(space.terms) + 1,
    )
    model = ToxicityModel(
        space,
        index,
        examples["doc_id"].to_numpy().astype(np.int64),
        examples["toxic"].to_numpy(),
        k,
    )
    if not model.toxic.any():
        return model
    votes = np.zeros(len(examples))
    offsets = entries.offsets.to_numpy()
    for i in np.flatnonzero(np.diff(offsets)):
        row_slice = slice(offsets[i], offsets[i + 1])
        neighbour_ids, cosines = index.nearest(
            term_ids[row_slice], values[row_slice], k + 1
        )
        votes[i] = model.vote(
            neighbour_ids[neighbour_ids != i][:k], cosines[neighbour_ids != i][:k]
        )
    slope, intercept = _fit_platt_scaling(
        votes, model.toxic, examples["weight"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def _term_counts(
    texts: pa.Array, vocab: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return text ids, term ids and counts, ordered by text, plus `vocab` (by default, all terms found)."""
    data, offsets = blocks.to_byte_buffer(texts)
    token_ids, offsets, tokens = blocks.words(
        blocks.from_byte_buffer(_CASE_FOLD_TABLE[data], offsets)
    )
    terms, source_ids = _extract_terms(tokens)
    vocab = pc.unique(terms) if vocab is None else vocab
    term_ids = pc.index_in(terms, vocab).fill_null(-1).to_numpy()
    term_ids, source_ids = term_ids[term_ids >= 0], source_ids[term_ids >= 0]

    # Expand each token occurrence into all of its terms.
    terms_per_token = np.bincount(source_ids, minlength=len(tokens))
    positions = np.flatnonzero((terms_per_token > 0)[token_ids])
    sizes = terms_per_token[token_ids[positions]]
    term_ids = term_ids[source_ids.argsort()][
        blocks.expand_ranges(
            blocks.sizes_to_offsets(terms_per_token)[token_ids[positions]], sizes
        )
    ]
    text_ids = np.repeat(offsets.searchsorted(positions, "right") - 1, sizes)
    keys, counts = np.unique(text_ids << 32 | term_ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts, vocab


def _extract_terms(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words and prefixes in space-free tokens, with the index of each term's source token."""
    tokens = pc.utf8_lower(tokens)
    is_alnum = pc.utf8_is_alnum(tokens).to_numpy(zero_copy_only=False)
    parts = pc.split_pattern_regex(tokens.filter(~is_alnum), r"[^\pL\pN\pM]+")
    words = pa.concat_arrays([tokens.filter(is_alnum), parts.flatten()])
    source_ids = np.append(
        np.flatnonzero(is_alnum),
        np.flatnonzero(~is_alnum)[parts.value_parent_indices().to_numpy()],
    )
    lengths = pc.utf8_length(words).to_numpy()
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words.filter(lengths > STEM_LENGTH), 0, STEM_LENGTH),
        "*",
        "",
    )
    terms = pa.concat_arrays([words.filter(lengths > 0), stems])
    return terms, np.append(source_ids[lengths > 0], source_ids[lengths > STEM_LENGTH])


def _term_count_lists(texts: pa.Array) -> pa.Array:
    text_ids, term_ids, counts, vocab = _term_counts(texts)
    postings = pa.StructArray.from_arrays(
        [vocab.take(term_ids), np.minimum(counts, _SIGNIFICANT_REPEATS)],
        ["term", "uses"],
    )
    return blocks.to_list_array(
        postings, text_ids.searchsorted(np.arange(len(texts) + 1))
    )


def _min_hash(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's word trigrams, which most of its near-duplicates share."""
    hashes, offsets = shingle_sets(texts, 3)
    return pa.array(
        np.append(hashes.view(np.int64), 0)[offsets[:-1]] * (np.diff(offsets) > 0)
    )


def _select_significant_terms(
    sample: DataFrame, max_terms: int, min_lift: float, expected_false_terms: float
) -> pa.Array:
    """Select terms significantly overrepresented in toxic examples, counting near-duplicates once.

    Long texts contain more terms, so the null hypothesis uses each class's share of all term occurrences.
    """
    deduped_ids = (
        sample.groupBy("family", "toxic")
        .agg(F.expr("min(doc_id) AS doc_id"))
        .select("doc_id")
    )
    terms = blocks.map_text_blocks(
        sample.sparkSession,
        _term_count_lists,
        "array<struct<term: string, uses: long>>",
    )
    postings = sample.join(F.broadcast(deduped_ids), "doc_id").select(
        "toxic", F.inline_outer(terms)
    )
    agg_exprs = [
        "sum(if(toxic, uses, 0)) AS toxic",
        "sum(if(toxic, 0, uses)) AS clean",
        "count_if(toxic) AS examples",
    ]
    term_stats = store(
        postings.groupBy("term").agg(*map(F.expr, agg_exprs)).where("term IS NOT NULL"),
        "terms",
    )
    # Safe to collect: one row per distinct frequency, and there are at most a few per example.
    histogram = (
        term_stats.groupBy(F.expr("toxic + clean"))
        .agg(F.count("*"), F.sum("toxic"))
        .collect()
    )
    frequency, term_count, toxic_count = (
        np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    toxic_rate = (toxic_count.sum() + 1) / (frequency @ term_count + 2)
    # Exclude terms too rare to reach a significance level from its multiple-testing correction (Tarone's method).
    num_testable = np.cumsum(term_count[::-1])[::-1]
    max_scores = -frequency * np.log(toxic_rate)
    threshold = np.maximum(
        np.log(num_testable / expected_false_terms),
        np.append(0, max_scores)[:-1] + 1e-6,
    ).min(initial=1e9)
    # The exponent of the Chernoff bound on the binomial tail.
    score_expr = f"""toxic * ln(toxic / (toxic + clean) / {toxic_rate}D)
                   + if(clean = 0, 0, clean * ln(clean / (toxic + clean) / {1 - toxic_rate}D))"""
    candidates = term_stats.where(
        f"toxic / {toxic_rate}D >= {min_lift}D * clean / {1 - toxic_rate}D AND examples > 1"
    )
    selected = candidates.selectExpr("term", f"{score_expr} AS surprise").where(
        F.col("surprise") >= float(threshold)
    )
    return pa.array(
        sorted(
            row.term
            for row in selected.orderBy(F.desc("surprise"), "term").take(max_terms)
        ),
        pa.string(),
    )


def _inverse_document_frequencies(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def find_term_ids(texts: pa.Array) -> pa.Array:
        text_ids, term_ids, _, _ = _term_counts(texts, terms)
        return blocks.to_list_array(
            term_ids, text_ids.searchsorted(np.arange(len(texts) + 1))
        )

    # Append a sentinel term id to every document so that its frequency is the document count.
    doc_terms = F.array_append(
        blocks.map_text_blocks(
            docs.sparkSession, find_term_ids, "array<long>", _BLOCK_BYTES
        ),
        len(terms),
    )
    frequencies = np.zeros(len(terms) + 1)
    for term_id, count in (
        docs.select(F.explode_outer(doc_terms).alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        frequencies[term_id] = count
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _fit_platt_scaling(
    votes: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling. Label smoothing keeps them finite under perfect separation."""
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ params
        return weights @ (np.logaddexp(0, logits) - targets * logits), inputs.T @ (
            weights * (sigmoid(logits) - targets)
        )

    slope, intercept = minimize(loss, np.zeros(2))
    return float(slope), float(intercept)

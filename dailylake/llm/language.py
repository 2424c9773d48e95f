"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed in Spark over all training texts. The weights are trained with
follow-the-regularised-leader (FTRL) using L1 and L2 penalties (McMahan et al., "Ad click prediction: a
view from the trenches", KDD 2013), which leaves most of them at exactly zero. Probabilities are
calibrated by temperature scaling on held-out examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.llm import blocks
from dailylake.llm.fitting import collect_sample, sample_labelled_docs, minimize

UNDETERMINED = "und"

LONGEST_NGRAM = 3

# N-grams are hashed into 2 ** 18 features, so the model's size does not depend on the corpus.
_BITS = 18
_FEATURES = 1 << _BITS
_MULTIPLIER = np.uint32(0x9E3779B1)

_WINDOW = blocks.MEGABYTE // 4
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. The entries of row i are at `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(
            np.split(self.features, self.offsets[1:-1]),
            np.split(self.values, self.offsets[1:-1]),
        )

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `slots` maps each feature to its row in `weights`, or to -1 if all its weights are zero."""

    languages: list[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        vectors = tf_idf(texts, self.idf)
        slots = self.slots[vectors.features]
        is_active = slots >= 0
        text_ids, slots, values = (
            vectors.owners()[is_active],
            slots[is_active],
            vectors.values[is_active],
        )
        return np.column_stack(
            [
                np.bincount(text_ids, values * row[slots], len(texts))
                for row in self.weights.T
            ]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            probabilities = _softmax(self.logits(texts)[has_letter] / self.temperature)
            predictions[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def fit_languages(
    docs: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 12 * blocks.MEGABYTE,
    l1: float = 0.02,
    l2: float = 0.01,
    epochs: int = 2,
) -> LanguageModel:
    """Train a language classifier on the `text` of documents with a non-null `lang`.

    Weights are fitted on a sample from `sample_labelled_docs`, capped at `max_examples` documents and
    `max_bytes`. Each document is used both in full and as a short excerpt, so the model handles short texts too.
    """
    docs = docs.where("lang IS NOT NULL")
    sample = collect_sample(
        sample_labelled_docs(
            docs, docs.selectExpr("doc_id", "lang AS label"), max_examples, max_bytes
        )
    )
    languages, classes = np.unique(sample["label"].to_pylist(), return_inverse=True)
    idf = _inverse_document_frequencies(docs)
    if not len(sample):
        return LanguageModel(
            [], idf, np.full(_FEATURES, -1, np.int32), np.zeros((0, 0))
        )

    is_holdout = np.zeros(len(sample), bool)
    for language in range(len(languages)):
        is_holdout[
            np.flatnonzero(classes == language)[
                _CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE
            ]
        ] = True
    texts, targets = _augment_with_excerpts(
        sample["text"].filter(~is_holdout), classes[~is_holdout]
    )
    rows = [
        row
        for block in blocks.iter_blocks(texts, _WINDOW)
        for row in tf_idf(block, idf).rows()
    ]
    model = LanguageModel(
        languages.tolist(),
        idf,
        *_fit_ftrl(rows, targets, len(languages), l1, l2, epochs),
    )
    if not is_holdout.any():
        return model
    texts, targets = _augment_with_excerpts(
        sample["text"].filter(is_holdout), classes[is_holdout]
    )
    logits = np.concatenate(
        [model.logits(block) for block in blocks.iter_blocks(texts, _WINDOW)]
    )
    return replace(model, temperature=fit_temperature(logits, targets))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its probability `lang_score`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the first language in code-point order. Identical texts get identical results.
    """
    prediction = blocks.map_text_blocks(
        docs.sparkSession, model.predict, "struct<lang: string, score: double>", _WINDOW
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "lang_score": prediction["score"]}
    )


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text after lower-casing it and padding both ends with a space."""
    code_points, offsets = blocks.to_code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    key_type = np.uint32 if len(texts) < 1 << (32 - _BITS) else np.uint64
    text_keys = np.repeat(
        np.arange(len(texts), dtype=key_type) << _BITS, np.diff(offsets)
    )
    keys = np.zeros(0, key_type)
    counts = np.zeros(0, np.int64)
    for start in range(0, len(code_points), 4 * _WINDOW):
        window = slice(start, start + 4 * _WINDOW + LONGEST_NGRAM - 1)
        new_keys, new_counts = np.unique(
            _ngram_keys(code_points[window], text_keys[window], 4 * _WINDOW),
            return_counts=True,
        )
        if start:
            new_keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        keys, counts = new_keys, new_counts
    row_offsets = keys.searchsorted(np.arange(len(texts) + 1, dtype=key_type) << _BITS)
    return SparseRows(
        row_offsets,
        (keys & (_FEATURES - 1)).astype(np.int32),
        counts.astype(np.float32),
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear term frequency scaling."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values)) * idf[counts.features]
    text_ids = counts.owners()
    norms = np.sqrt(np.bincount(text_ids, values * values, len(texts))).astype(
        np.float32
    )
    return replace(counts, values=values / norms[text_ids])


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """Fit the temperature that minimises log loss. Label smoothing with one pseudo-count keeps it above zero."""
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[classes] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )

    def loss_fn(log_scale: np.ndarray) -> tuple[float, np.ndarray]:
        scaled = logits * np.exp(log_scale.clip(-20, 20))
        loss = np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()
        return loss, np.array([((_softmax(scaled) - targets) * scaled).sum()])

    return float(np.exp(-minimize(loss_fn, np.zeros(1))[0]))


def _ngram_keys(
    code_points: np.ndarray, text_keys: np.ndarray, n_starts: int
) -> np.ndarray:
    """Return a packed (text index, feature) key for each n-gram starting in the first `n_starts` code points."""
    keys = []
    hashes = np.ones(len(code_points), np.uint32)
    for offset in range(LONGEST_NGRAM):
        count = max(0, min(n_starts, len(code_points) - offset))
        hashes = hashes[:count]
        hashes = (
            (hashes ^ hashes >> 15) * _MULTIPLIER + code_points[offset : offset + count]
        ) * _MULTIPLIER
        keys.append(
            (text_keys[:count] | hashes >> (32 - _BITS))[
                text_keys[:count] == text_keys[offset : offset + count]
            ]
        )
    return np.concatenate(keys)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        totals = np.zeros(_FEATURES + 1, np.int64)
        for batch in batches:
            for block in blocks.iter_blocks(batch["text"], _WINDOW):
                np.add.at(totals, ngram_counts(block).features, 1)
            totals[-1] += len(batch)
        seen = np.flatnonzero(totals)
        yield pa.record_batch([seen, totals[seen]], ["feature", "documents"])

    blocks.prepare_workers(docs.sparkSession)
    counts = docs.selectExpr(f"{blocks.CLEAN_TEXT_EXPR} AS text").mapInArrow(
        count_documents, "feature long, documents long"
    )
    totals = (
        counts.groupBy("feature").agg(F.expr("sum(documents) AS documents")).toArrow()
    )
    frequencies = np.zeros(_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _augment_with_excerpts(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the examples followed by a random excerpt of 16 to 128 characters from each."""
    rng = np.random.default_rng(0)
    sizes = (2 ** rng.uniform(4, 7, len(texts))).astype(int)
    starts = rng.integers(
        0, np.maximum(pc.utf8_length(texts).to_numpy() - sizes, 0) + 1
    )
    excerpts = [
        text.as_py()[start : start + size]
        for text, start, size in zip(texts, starts, sizes)
    ]
    return pa.concat_arrays([texts, pa.array(excerpts, texts.type)]), np.tile(
        classes, 2
    )


def _fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    classes: np.ndarray,
    n_classes: int,
    l1: float,
    l2: float,
    epochs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL-Proximal with per-coordinate learning rates. Return the feature slots and non-zero weight rows."""
    alpha, beta = 1.0, 0.1
    seen = np.zeros(_FEATURES, bool)
    for features, _ in rows:
        seen[features] = True
    feature_to_row = np.cumsum(seen) - 1
    z, sqrt_n = np.zeros((2, seen.sum(), n_classes), np.float32)

    def compute_weights(z_rows: np.ndarray, sqrt_n_rows: np.ndarray) -> np.ndarray:
        return (z_rows.clip(-l1, l1) - z_rows) / ((beta + sqrt_n_rows) / alpha + l2)

    rng = np.random.default_rng(0)
    for example in np.concatenate([rng.permutation(len(rows)) for _ in range(epochs)]):
        features, values = rows[example]
        indices = feature_to_row[features]
        z_rows, sqrt_n_rows = z.take(indices, axis=0), sqrt_n.take(indices, axis=0)
        weights = compute_weights(z_rows, sqrt_n_rows)
        errors = _softmax(values @ weights)
        errors[classes[example]] -= 1
        gradient = np.outer(values, errors)
        sqrt_n[indices] = new_sqrt_n = np.sqrt(
            sqrt_n_rows * sqrt_n_rows + gradient * gradient
        )
        z[indices] = z_rows + gradient - (new_sqrt_n - sqrt_n_rows) / alpha * weights

    weights = compute_weights(z, sqrt_n)
    is_active = weights.any(axis=1)
    slots = np.full(_FEATURES, -1, np.int32)
    slots[np.flatnonzero(seen)[is_active]] = np.arange(is_active.sum())
    return slots, np.asfortranarray(weights[is_active])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

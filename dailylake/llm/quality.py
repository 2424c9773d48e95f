"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its unary score is a linear function of its own features and
those of the previous and next lines, and a coupling term favours equal labels on adjacent lines.
Forward-backward gives each line's marginal; the document score is their mean, weighted by line length.

Labels are only available per document, so lines inherit their document's label. Each training
chain concatenates two documents; otherwise the CRF would never observe a label change and would
learn that none occur.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dailylake.llm import blocks
from dailylake.llm.fitting import (
    collect_sample,
    sample_labelled_docs,
    minimize,
    sigmoid,
)

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _SHOUT, _SYMBOL = _KINDS = range(8)

# Punctuation used in ordinary prose; all other marks are classified as symbols.
_PUNCTUATION = {_STOP: ".。।", _PAUSE: ",;:'\"()-‘’“”«»–—，、", _SHOUT: "!?¡¿！？"}

_SHORT_WORD_LENGTH = 3

# Inherited labels make adjacent lines look as predictive as the line itself, so regularize their weights more.
_NEIGHBOUR_PENALTY = 30


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts, with `offsets` marking the text boundaries."""

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        split = pc.split_pattern(texts, "\n")
        lines, starts = (
            pc.utf8_trim_whitespace(split.flatten()),
            split.offsets.to_numpy(),
        )
        lengths = pc.utf8_length(lines).to_numpy()
        non_blank = lengths > 0
        lines, text_indices = (
            lines.filter(non_blank),
            split.value_parent_indices().to_numpy()[non_blank],
        )
        keys = text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        shape_features = np.concatenate(
            [
                _extract_shape_features(block)
                for block in (lines[:0], *blocks.iter_blocks(lines, blocks.MEGABYTE))
            ]
        )
        features = np.column_stack(
            [shape_features, np.log(counts[inverse], dtype=np.float32)]
        )
        line_numbers = np.flatnonzero(non_blank) - starts[text_indices]
        return cls(
            blocks.sizes_to_offsets(non_blank)[starts],
            line_numbers,
            lengths[non_blank],
            features,
        )

    def opening(self, every: int = 1) -> np.ndarray:
        """Return a mask of the lines that start a chain, with `every` texts per chain."""
        is_start = np.zeros(len(self.lengths) + 1, bool)
        is_start[self.offsets[::every]] = True
        return is_start[:-1]


@dataclass(frozen=True)
class QualityModel:
    """Fitted CRF parameters. `weights` has one column each for the current, previous and next line."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    coupling: float

    def marginals(self, lines: Lines) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        is_start = lines.opening()
        unary = _unary_scores(
            _standardize(lines.features, self.centre, self.spread) @ self.weights,
            is_start,
        )
        return forward_backward(unary, is_start, self.coupling)[0]

    def scores(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(lines.offsets))
        good_chars = np.bincount(
            text_indices, self.marginals(lines) * lines.lengths, len(texts)
        )
        return pa.array(
            np.round(
                good_chars
                / np.maximum(blocks.segment_sums(lines.lengths, lines.offsets), 1),
                9,
            )
        )

    def line_scores(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        fields = [
            lines.numbers.astype(np.int32),
            lines.lengths.astype(np.int32),
            self.marginals(lines),
        ]
        return blocks.to_list_array(
            pa.StructArray.from_arrays(fields, ["line", "n_chars", "good"]),
            lines.offsets,
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 12 * blocks.MEGABYTE,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit the CRF to `labels` (`doc_id`, `label`; 1 is good) by L2-regularized maximum likelihood.

    Trains on at most `max_examples` documents and `max_bytes` from `sample_labelled_docs`, and keeps
    that sample's balanced class prior. With no labelled lines, the model predicts 0.5 for every line.
    """
    sample = collect_sample(sample_labelled_docs(docs, labels, max_examples, max_bytes))
    lines = Lines.of(sample["text"])
    is_good = np.repeat(
        sample["label"].to_numpy(zero_copy_only=False) == 1, np.diff(lines.offsets)
    )
    n_features = lines.features.shape[1]
    if not len(is_good):
        return QualityModel(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features + 1, 3)),
            0.0,
        )
    mean = lines.features.mean(axis=0, dtype=float)
    scale = lines.features.std(axis=0, dtype=float) + 0.05
    features = _standardize(lines.features, mean, scale)
    is_start = lines.opening(every=2)
    agreements = np.sum((is_good[1:] == is_good[:-1]) & ~is_start[1:])
    penalties = penalty * np.append(
        np.tile([1, _NEIGHBOUR_PENALTY, _NEIGHBOUR_PENALTY], n_features + 1), 1
    )

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        unary = _unary_scores(features @ parameters[:-1].reshape(-1, 3), is_start)
        coupling = parameters[-1]
        marginals, expected_agreements, log_partition = forward_backward(
            unary, is_start, coupling
        )
        errors = marginals - is_good
        context_errors = np.column_stack(
            [errors, np.roll(errors * ~is_start, -1), np.roll(errors, 1) * ~is_start]
        )
        gradient = (
            np.append(features.T @ context_errors, expected_agreements - agreements)
            + penalties * parameters
        )
        return (
            log_partition
            - unary @ is_good
            - coupling * agreements
            + penalties @ parameters**2 / 2,
            gradient,
        )

    fitted = minimize(loss, np.zeros(len(penalties)))
    return QualityModel(mean, scale, fitted[:-1].reshape(-1, 3), float(fitted[-1]))


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "quality_score"
) -> DataFrame:
    """Add a quality score from 0 to 1: the expected fraction of the full `text` that is in good lines.

    Null, empty and blank texts score 0. The score depends only on the text, so identical texts get
    identical scores.
    """
    return docs.withColumn(
        output_col, blocks.map_text_blocks(docs.sparkSession, model.scores, "double")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Filter `docs` to rows that score at least `threshold`, preserving all columns."""
    return docs.where(
        blocks.map_text_blocks(docs.sparkSession, model.scores, "double") >= threshold
    )


def label_lines(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `lines` column with each non-blank line's zero-based number, length and probability of being good."""
    return_type = "array<struct<line: int, n_chars: int, good: double>>"
    return docs.withColumn(
        "lines",
        blocks.map_text_blocks(docs.sparkSession, model.line_scores, return_type),
    )


def forward_backward(
    unary: np.ndarray, is_start: np.ndarray, coupling: float
) -> tuple[np.ndarray, float, float]:
    """Run forward-backward inference over a batch of chains.

    Returns the marginals, the expected number of adjacent pairs with equal labels, and the log
    partition function. A labelling's score is the sum of `unary` over its good lines plus
    `coupling` for each adjacent pair with equal labels.
    """
    stay_prob = sigmoid(np.clip(coupling, -30, 30))
    transition = np.array([[stay_prob, 1 - stay_prob], [1 - stay_prob, stay_prob]])
    emissions = sigmoid(np.column_stack([-unary, unary]))
    forward = _forward_pass(emissions, is_start, transition)
    backward = _forward_pass(emissions[::-1], np.roll(is_start, -1)[::-1], transition)[
        ::-1
    ]
    previous = np.where(is_start[:, None], 0.5, np.roll(forward, 1, axis=0))
    prior = previous @ transition
    normalizer = (prior * backward).sum(axis=1)
    agreements = (stay_prob * (previous * backward).sum(axis=1) / normalizer)[
        ~is_start
    ].sum()
    log_partition_terms = (
        np.log((prior * emissions).sum(axis=1))
        + np.logaddexp(0, unary)
        + np.logaddexp(0, coupling * ~is_start)
    )
    return (
        prior[:, 1] * backward[:, 1] / normalizer,
        agreements,
        log_partition_terms.sum(),
    )


def _forward_pass(
    emissions: np.ndarray, is_start: np.ndarray, transition: np.ndarray
) -> np.ndarray:
    """Return each line's label probabilities, conditioned on the lines up to and including it.

    The step matrices are multiplied with a parallel prefix scan, so a chain of n lines takes log n
    vectorized steps.
    """
    products = np.where(is_start, 0.5, transition[:, :, None]) * emissions.T
    indices = np.arange(len(is_start))
    chain_positions = indices - np.maximum.accumulate(indices * is_start)
    stride = 1
    while len(active := np.flatnonzero(chain_positions >= stride)):
        left = products.take(active - stride, axis=2)
        right = products.take(active, axis=2)
        product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, active] = product / product.sum(axis=(0, 1))
        stride *= 2
    return (products[0] / products[0].sum(axis=0)).T


def _standardize(
    features: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Standardize the features, clip them so that outliers cannot dominate, and append an intercept column."""
    return np.column_stack(
        [np.clip((features - mean) / scale, -6, 6), np.ones(len(features))]
    )


def _unary_scores(context_scores: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Sum each line's own score and the contributions of its neighbours in the same chain."""
    return (
        context_scores[:, 0]
        + np.roll(context_scores[:, 1], 1) * ~is_start
        + np.roll(context_scores[:, 2] * ~is_start, -1)
    )


def _extract_shape_features(lines: pa.Array) -> np.ndarray:
    """Extract language-independent line features: character classes, word lengths and repetition."""
    n_lines = len(lines)
    code_points, offsets = blocks.to_code_points(lines)
    char_classes = _build_char_class_table()[code_points]
    lengths = np.diff(offsets)
    bin_indices = np.repeat(np.arange(n_lines) * len(_KINDS), lengths) + char_classes
    ratios = (
        np.bincount(bin_indices, minlength=n_lines * len(_KINDS)).reshape(
            n_lines, len(_KINDS)
        )
        / lengths[:, None]
    )

    word_ids, word_offsets, vocabulary = blocks.words(lines)
    word_counts = np.diff(word_offsets)
    line_indices = np.repeat(np.arange(n_lines), word_counts)
    keys = line_indices << 32 | word_ids
    sorted_keys = np.sort(keys)
    word_flags = [
        keys == np.append(-1, keys)[:-1],
        sorted_keys == np.append(-1, sorted_keys)[:-1],
        pc.utf8_length(vocabulary).to_numpy()[word_ids] <= _SHORT_WORD_LENGTH,
        ~pc.utf8_is_alpha(pc.utf8_slice_codeunits(vocabulary, 0, 1)).to_numpy(
            zero_copy_only=False
        )[word_ids],
    ]
    flag_counts = np.column_stack(
        [blocks.segment_sums(flags, word_offsets) for flags in word_flags]
    )
    ratios = np.column_stack(
        [ratios, flag_counts / np.maximum(word_counts, 1)[:, None]]
    )
    boundary_flags = [
        char_classes[offsets[:-1]] == _UPPER,
        char_classes[offsets[1:] - 1] == _STOP,
    ]
    log_lengths = [np.log(lengths), np.log(lengths / np.maximum(word_counts, 1))]
    return np.column_stack(
        [ratios, np.sqrt(ratios), *boundary_flags, *log_lengths]
    ).astype(np.float32)


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {"L": _LOWER, "M": _LOWER, "N": _DIGIT, "Z": _SPACE}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (
            _UPPER if category == "Lu" else class_by_category.get(category[0], _SYMBOL)
            for category in categories
        ),
        np.uint8,
    )
    for char_class, chars in {**_PUNCTUATION, _SPACE: "\t\r"}.items():
        table[list(map(ord, chars))] = char_class
    return table

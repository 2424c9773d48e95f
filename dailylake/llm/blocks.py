"""Utilities for running vectorised Python over texts in size-limited blocks."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dailylake.runtime import distribute_package

MEGABYTE = 1 << 20

CLEAN_TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * MEGABYTE

# Spark closes a batch just after it exceeds the size limit; tolerate the overshoot instead of splitting it.
_SIZE_TOLERANCE = 1.1

# Second-to-last UTF-8 byte of every non-ASCII whitespace character and of SentencePiece's space marker.
_UNICODE_SPACE_BYTES = np.array([0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2], np.uint8)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and set the Arrow batch byte limit if it is not already configured."""
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def map_text_blocks(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = MEGABYTE,
) -> Column:
    """Apply `compute` to blocks of unsplit `text` values and return a column with one result per row."""
    prepare_workers(spark)

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_blocks(texts, block_bytes):
                yield compute(block)
                pa.default_memory_pool().release_unused()
        # Workers are reused across tasks, so also make the C allocator release memory that NumPy has freed.
        pa.system_memory_pool().release_unused()

    return process_batches(F.expr(CLEAN_TEXT_EXPR))


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices of similar total size, each up to roughly `limit`, without splitting items."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    total_size = int(sizes.sum(dtype=np.int64))
    num_slices = max(1, math.ceil(total_size / (_SIZE_TOLERANCE * limit)))
    boundaries = np.unique(
        np.r_[
            np.searchsorted(starts, np.arange(num_slices) * total_size / num_slices),
            len(sizes),
        ]
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def iter_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Iterate over consecutive blocks of whole texts, balanced by byte size."""
    return (
        texts[block_slice]
        for block_slice in balanced_slices(
            pc.binary_length(texts).to_numpy(), block_bytes
        )
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the per-text offsets."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the per-text offsets."""
    code_points = np.frombuffer(
        str(to_byte_buffer(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return dictionary-encoded word IDs, per-text offsets and the vocabulary."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    is_nonempty = word_ids != encoded.dictionary.index("").as_py()
    return (
        word_ids[is_nonempty],
        sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
        encoded.dictionary,
    )


def split_into_spans(
    texts: pa.Array, span_bytes: int = 1
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into spans of about `span_bytes` and return the spans and the per-text offsets into them.

    Splits occur only before a space that follows a visible character and does not end the text.
    Tokenizers that split on whitespace never produce a token across such a boundary.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = data == 0x20
    is_nonempty = offsets[1:] > offsets[:-1]
    is_boundary[offsets[:-1][is_nonempty]] = is_boundary[
        offsets[1:][is_nonempty] - 1
    ] = False
    boundaries = np.flatnonzero(is_boundary)
    prev_bytes = data[boundaries - 1]
    boundaries = boundaries[
        (prev_bytes > 0x20)
        & (
            (prev_bytes < 0x7F)
            | (prev_bytes > 0x7F) & ~np.isin(data[boundaries - 2], _UNICODE_SPACE_BYTES)
        )
    ]
    if span_bytes > 1:
        boundaries = boundaries[np.diff(boundaries // span_bytes, prepend=0) > 0]
    insert_indices = np.searchsorted(boundaries, offsets)
    return from_byte_buffer(
        data, np.insert(boundaries, insert_indices, offsets)
    ), insert_indices + np.arange(len(offsets))


class SpanCache:
    """Computes one value per distinct span and caches up to `limit` bytes of the earliest (usually common) spans."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        value_type: pa.DataType,
        limit: int = 12 * MEGABYTE,
    ):
        self._compute, self._limit = compute, limit
        self._spans = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def __call__(self, spans: pa.Array) -> pa.Array:
        num_cached = len(self._spans)
        encoded = pa.concat_arrays(
            [self._spans, spans.cast(pa.string())]
        ).dictionary_encode()
        uncached_spans = encoded.dictionary[num_cached:]
        values = (
            pa.concat_arrays([self._values, self._compute(uncached_spans)])
            if len(uncached_spans)
            else self._values
        )
        if encoded.dictionary.nbytes <= self._limit:
            self._spans, self._values = encoded.dictionary, values
        return values.take(encoded.indices[num_cached:])

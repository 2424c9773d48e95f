"""Word shingles, MinHash signatures and the near-duplicate matching rule."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from dailylake.llm import blocks

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The top byte of a signature entry holds the coordinate index; the remaining bits hold the hash value.
_VALUE_BITS = 56

SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, signature: array<long>>"
FULL_SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, signature: array<long>, shingles: array<long>>"


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and the per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size`
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    word_ids, offsets, vocabulary = blocks.words(pc.ascii_lower(texts))
    vocabulary = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[word_ids]
    # Zero-pad each text so that shingles never cross text boundaries and short texts fill one shingle.
    hashes = np.insert(hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    n_windows = len(hashes) - (shingle_size - 1)
    shingles = np.zeros(max(n_windows, 0), np.uint64)
    for position in range(shingle_size):
        shingles = (
            shingles + hashes[position : position + n_windows]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    sizes = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(texts)) * (shingle_size - 1)
    sizes = np.maximum(sizes - (shingle_size - 1), sizes > 0)
    shingles = shingles[blocks.expand_ranges(starts, sizes)]
    offsets = blocks.sizes_to_offsets(sizes)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_new = shingles != np.roll(shingles, 1)
    is_new[offsets[:-1][sizes > 0]] = True
    return shingles[is_new], blocks.sizes_to_offsets(is_new)[offsets]


@dataclass(frozen=True)
class NearDuplicateRule:
    """Two documents match if the Jaccard similarity of their shingle sets is at least `similarity`.

    Only pairs whose signatures agree in at least `matches` of the `coordinates` are compared.
    `miss_rate` bounds the false negative rate for a pair exactly at the threshold; more similar
    pairs are missed far less often.
    """

    words: int = 5
    similarity: float = 0.8
    coordinates: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            self.words > 0
            and 0 < self.similarity <= 1
            and 0 < self.coordinates <= 256
            and self.matches > 0
        ):
            raise ValueError(
                "need words, a similarity in (0, 1] and enough coordinates for it, 256 at most"
            )

    @cached_property
    def matches(self) -> int:
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(prob <= self.miss_rate for prob in binomial_cdf)

    def is_reached(self, intersection_size, size_sum):
        """Check the Jaccard threshold from two sets' intersection size and summed sizes; accepts arrays or columns."""
        return (
            intersection_size * self._ratio.denominator
            >= (size_sum - intersection_size) * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)

    def sketch(self, texts: pa.Array, with_shingles: bool = False) -> pa.Array:
        """Return a `SKETCH_SCHEMA` struct per text, or `FULL_SKETCH_SCHEMA` if `with_shingles` is set.

        A text with no shingles has an empty signature.
        """
        shingles, offsets = shingle_sets(texts, self.words)
        sizes = np.diff(offsets)
        digests = [
            xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets[:-1], offsets[1:])
        ]
        signatures = (
            self._signatures(shingles, np.unique(offsets)).ravel().view(np.int64)
        )
        fields = {
            "n_shingles": pa.array(sizes),
            "digest": pa.array(digests, pa.binary()),
            "signature": blocks.to_list_array(
                signatures, blocks.sizes_to_offsets(sizes > 0) * self.coordinates
            ),
        }
        if with_shingles:
            fields["shingles"] = blocks.to_list_array(shingles.view(np.int64), offsets)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures.

        Each coordinate permutes the hashes with an odd multiplier and takes the minimum of each set.
        """
        multipliers = [
            np.uint64(xxh3_64_intdigest(b"", seed) | 1)
            for seed in range(self.coordinates)
        ]
        min_hashes = np.empty((self.coordinates, len(offsets) - 1), np.uint64)
        # Process the sets in small batches so they stay in the CPU cache across all coordinates.
        for batch in blocks.balanced_slices(np.diff(offsets), 1 << 14):
            batch_shingles = shingles[offsets[batch.start] : offsets[batch.stop]]
            starts = offsets[batch] - offsets[batch.start]
            for row, multiplier in zip(min_hashes, multipliers):
                np.minimum.reduceat(batch_shingles * multiplier, starts, out=row[batch])
        return (
            min_hashes.T & ((1 << _VALUE_BITS) - 1)
            | np.arange(self.coordinates, dtype=np.uint64) << _VALUE_BITS
        )

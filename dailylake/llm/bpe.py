"""Byte-level BPE encoding and decoding, with token ids that match tiktoken.

Merges are vectorized across words. Each task collects the uncached words from a block of hundreds
of documents and applies the merges to all of them at once, in rank order. An inverted index maps
each pending token pair to its positions, so a merge touches only the positions where it applies
and their two neighbours. No text is shuffled.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.llm import blocks

# Pre-tokenization pattern: contractions, letters, digits, symbols and whitespace. Merges never cross matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits after Unicode 16.0. tiktoken still treats them as symbols.
_NEWER_UNICODE_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

BLOCK_BYTES = 2 * blocks.MEGABYTE

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary and its pair merge table. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.gap = max(tokens_by_rank) + 1
        self.tokens = pa.array(map(tokens_by_rank.get, range(self.gap)), pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)] + [self.gap], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array(
            [pair for pair, _ in merges] + [np.iinfo(np.int64).max], np.int64
        )
        self._merged = np.array([rank for _, rank in merges] + [_NO_MERGE], np.int32)
        self.byte_merges = self.merged(self.byte_ids[:, None], self.byte_ids)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self.tokens.equals(other.tokens)

    def __hash__(self) -> int:
        return len(self.tokens)

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a `.tiktoken` file with one base64 token and rank per line. Only the driver needs the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return each pair's merge rank, or `_NO_MERGE` (greater than any rank) if it has none."""
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add `token_ids`, the encoding of the full `text`. Null or empty text yields an empty array.

    Special tokens are encoded as ordinary text. Among pairs of equal rank, the leftmost merges
    first. Every row is encoded, including duplicates. `block_bytes` does not affect the result.
    """
    encode_fn = partial(encode_texts, vocabulary=vocabulary, block_bytes=block_bytes)
    return docs.withColumn(
        "token_ids",
        blocks.map_text_blocks(docs.sparkSession, encode_fn, "array<int>", block_bytes),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column; null if the array is null or has a null or unknown id."""
    blocks.prepare_workers(df.sparkSession)
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode_lists(ids, tokens) for ids in batches)

    return df.withColumn("decoded", decode_batches("token_ids"))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Equivalent to `encode` followed by `decode`, but uses one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, vocabulary, block_bytes)
        return pa.StructArray.from_arrays(
            [ids, _decode_lists(ids, vocabulary.tokens)], ["token_ids", "decoded"]
        )

    result = blocks.map_text_blocks(
        docs.sparkSession,
        round_trip,
        "struct<token_ids: array<int>, decoded: binary>",
        block_bytes,
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, block_bytes: int
) -> pa.ListArray:
    """Return the token ids of each text. Texts longer than a block are encoded in parts."""
    parts, offsets = blocks.split_into_spans(texts, block_bytes // 8)
    encoded = []
    for block in blocks.iter_blocks(parts, block_bytes):
        spans, span_offsets = blocks.split_into_spans(block)
        encoded.append(
            _concat_lists(_build_span_encoder(vocabulary)(spans), span_offsets)
        )
    return _concat_lists(pa.concat_arrays(encoded), offsets)


@lru_cache(maxsize=1)
def _build_span_encoder(vocabulary: Vocabulary) -> blocks.SpanCache:
    def encode_spans(spans: pa.Array) -> pa.ListArray:
        words, offsets = _pretokenize(spans)
        words = words.dictionary_encode()
        return _concat_lists(
            _BpeMerger(words.dictionary, vocabulary).run().take(words.indices), offsets
        )

    return blocks.SpanCache(encode_spans, pa.list_(pa.int32()), 4 * blocks.MEGABYTE)


@lru_cache(maxsize=1)
def _compile_split_pattern() -> regex.Pattern:
    """Compile the split pattern with letters and digits pinned to Unicode 16.0. ASCII is tried first for speed."""
    pattern = SPLIT_PATTERN
    for category, ascii_set, excluded in (
        (r"\p{L}", "a-zA-Z", _NEWER_UNICODE_LETTERS),
        (r"\p{N}", "0-9", _NEWER_UNICODE_DIGITS),
    ):
        ranges = "".join(
            "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
            for hex_range in excluded.split()
        )
        pattern = pattern.replace(category, f"[{ascii_set}[{category}--[{ranges}]]]")
    return regex.compile(pattern, regex.VERSION1)


def _pretokenize(spans: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split spans into words. Return a flat binary array of words and each span's offset into it."""
    find_words = _compile_split_pattern().findall
    words, counts = [], []
    for block in blocks.iter_blocks(spans, blocks.MEGABYTE // 16):
        matches = list(map(find_words, block.to_numpy(zero_copy_only=False)))
        words.append(pa.array(list(chain.from_iterable(matches)), pa.binary()))
        counts.extend(map(len, matches))
    return pa.concat_arrays(words), blocks.sizes_to_offsets(np.array(counts))


def _concat_lists(parts: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    return blocks.to_list_array(parts.values, parts.offsets.to_numpy()[offsets])


def _decode_lists(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens)))
    offsets = blocks.sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    decoded = pc.binary_join(
        blocks.to_list_array(
            tokens.take(pc.if_else(in_range, flat_ids, None)), offsets
        ),
        b"",
    )
    return pc.if_else(ids.is_valid(), decoded, None)


class _BpeMerger:
    """Applies BPE merges to a batch of words stored as one linked list, with a `gap` sentinel around each word.

    `due` holds the merge rank of the pair starting at each position. `index` maps a rank to its
    queued positions; entries invalidated by a later merge are dropped lazily on read.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = blocks.to_byte_buffer(words)
        self.vocabulary = vocabulary
        self.gaps = offsets + np.arange(len(offsets))
        # A word that is in the vocabulary maps directly to that token, even if merging would give another result.
        word_token_ids = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
        masked_bytes = np.where(
            np.repeat(word_token_ids < 0, np.diff(offsets)), data, np.int16(256)
        )
        padded_bytes = np.insert(masked_bytes, offsets, 256)
        self.token = vocabulary.byte_ids[padded_bytes]
        self.token[self.gaps[:-1][word_token_ids >= 0] + 1] = word_token_ids[
            word_token_ids >= 0
        ]
        positions = np.arange(len(padded_bytes), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.due = np.full(len(padded_bytes), _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.pending: list[int] = []
        self._post(
            positions[:-1], vocabulary.byte_merges[padded_bytes[:-1], padded_bytes[1:]]
        )

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        while self.pending:
            rank = heapq.heappop(self.pending)
            candidates = np.concatenate(self.index.pop(rank))
            candidates = candidates[self.due[candidates] == rank]
            if len(candidates):
                self._merge(rank, np.sort(candidates))
        is_token = self.token != self.vocabulary.gap
        return blocks.to_list_array(
            self.token[is_token], np.cumsum(is_token, dtype=np.int32)[self.gaps]
        )

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        starts = self._without_overlaps(candidates)
        ends = self.after[self.after[starts]]
        left_ids = self.token[self.before[starts]]
        left_ids[1:][ends[:-1] == starts[1:]] = rank
        left_ranks = self.vocabulary.merged(left_ids, rank)
        right_ranks = self.vocabulary.merged(rank, self.token[ends])
        creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if creates_lower_rank.any():
            # A new lower-rank pair takes priority, so defer the merges to its right in the same word.
            word_indices = self.gaps.searchsorted(starts)
            is_ready = (
                np.r_[0, np.maximum.accumulate(word_indices * creates_lower_rank)[:-1]]
                != word_indices
            )
            starts = starts[is_ready]
            ends = ends[is_ready]
            left_ranks = left_ranks[is_ready]
            right_ranks = right_ranks[is_ready]
            self._post(candidates, self.due[candidates])
        removed = self.after[starts]
        self.token[starts], self.token[removed], self.due[removed] = (
            rank,
            self.vocabulary.gap,
            _NO_MERGE,
        )
        self.after[starts], self.before[ends] = ends, starts
        # Enqueue the pair between two adjacent merged tokens only once, from the right-hand token.
        non_adjacent = np.append(ends[:-1] != starts[1:], True)
        self._post(
            np.concatenate([starts[non_adjacent], self.before[starts]]),
            np.concatenate([right_ranks[non_adjacent], left_ranks]),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other position in each run of overlapping pairs (as in `aaaa`), starting from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(indices * np.append(True, ~overlaps))
        return positions[(indices - run_start) % 2 == 0]

    def _post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.due[positions] = ranks
        order = ranks.argsort()[: np.count_nonzero(ranks != _NO_MERGE)]
        if not len(order):
            return
        positions, ranks = positions[order], ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.pending, rank)
            self.index[rank].append(positions[start:end])

"""Exact token counts for full texts, matching the tokenizer library's output.

Texts are passed to Python in Arrow blocks balanced by byte size, and only the counts are returned.
Texts are split into spans at boundaries that no token crosses, so a long text is never tokenized
in one piece, and counts are cached so that repeated spans are not re-encoded.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dailylake.llm import blocks

_BYTES_PER_CALL = 16 << 10

# Covers the cases that splitting could affect: repeated spaces, newlines, punctuation, digits and accents.
_PROBE_TEXT = "Ab 's   cd, 12 \n\n é \N{COMBINING ACUTE ACCENT}x ... \t中  "


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` (.json) or SentencePiece (.model) file, serialized with each task."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        path = Path(path)
        if path.suffix not in _TOKENIZER_BY_SUFFIX:
            raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, block_bytes: int = 8 * blocks.MEGABYTE
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for the full `text`; both are 0 if it is null or empty.

    No truncation, padding or BOS/EOS tokens are applied. Special tokens within a text follow
    the library's default handling. Every row is counted, including duplicates.
    """
    count_fn = partial(count_texts, tokenizer=tokenizer, block_bytes=block_bytes)
    return docs.withColumns(
        {
            "n_bytes": F.expr("bigint(coalesce(octet_length(text), 0))"),
            "n_tokens": blocks.map_text_blocks(
                docs.sparkSession, count_fn, "long", block_bytes
            ),
        }
    )


def count_texts(
    texts: pa.Array, tokenizer: TokenizerFile, block_bytes: int
) -> pa.Array:
    """Return the token count of each text. Texts are not split if tokens may span spaces."""
    counter = _get_token_counter(tokenizer)
    if not counter.splits_safely:
        return counter.opening(texts)
    chunks, offsets = blocks.split_into_spans(texts, block_bytes // 8)
    is_first_chunk = np.zeros(len(chunks), bool)
    is_first_chunk[offsets[:-1]] = True
    slices = blocks.balanced_slices(
        np.diff(blocks.to_byte_buffer(chunks)[1]), block_bytes
    )
    counts = np.concatenate(
        [counter.by_spans(chunks[batch], is_first_chunk[batch]) for batch in slices]
    )
    return pa.array(blocks.segment_sums(counts, offsets))


class _HuggingFaceTokenizer:
    def __init__(self, content: bytes):
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def stops_at_spaces(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        splits_on_spaces = (
            pre_tokenizer is not None and len(pre_tokenizer.pre_tokenize_str("a b")) > 1
        )
        return splits_on_spaces and not any(
            " " in token.content.lstrip(" ") or token.rstrip for token in added_tokens
        )

    def lengths(self, texts: Sequence[str], continued: bool) -> list[int]:
        return list(
            map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class _SentencePieceTokenizer:
    def __init__(self, content: bytes):
        self.processor = SentencePieceProcessor(model_proto=content)
        self.adds_space = self.processor.normalize("a").startswith("▁")

    def stops_at_spaces(self) -> bool:
        pieces = self.processor.id_to_piece(list(range(self.processor.vocab_size())))
        return not any("▁" in piece.lstrip("▁") for piece in pieces)

    def lengths(self, texts: Sequence[str], continued: bool) -> list[int]:
        """Return token counts, dropping the leading space of `continued` spans if the library adds its own."""
        if continued and self.adds_space:
            texts = [text[1:] for text in texts]
        return list(map(len, self.processor.encode(texts, num_threads=1)))


_TOKENIZER_BY_SUFFIX = {
    ".json": _HuggingFaceTokenizer,
    ".model": _SentencePieceTokenizer,
}


class _TokenCounter:
    """A per-worker tokenizer with separate count caches for initial and continuation spans."""

    def __init__(self, tokenizer: TokenizerFile):
        self.library = _TOKENIZER_BY_SUFFIX[tokenizer.suffix](tokenizer.content)
        self.opening = blocks.SpanCache(
            partial(self._lengths, continued=False), pa.int64()
        )
        self.continuing = blocks.SpanCache(
            partial(self._lengths, continued=True), pa.int64()
        )
        probe_counts = self.by_spans(pa.array([_PROBE_TEXT]), np.array([True])).tolist()
        self.splits_safely = (
            self.library.stops_at_spaces()
            and probe_counts == self.library.lengths([_PROBE_TEXT], False)
        )

    def by_spans(self, chunks: pa.Array, is_first_chunk: np.ndarray) -> np.ndarray:
        spans, offsets = blocks.split_into_spans(chunks)
        is_first_span = np.zeros(len(spans), bool)
        is_first_span[offsets[:-1][is_first_chunk]] = True
        counts = np.zeros(len(spans), np.int64)
        counts[is_first_span] = self.opening(spans.filter(is_first_span))
        counts[~is_first_span] = self.continuing(spans.filter(~is_first_span))
        return blocks.segment_sums(counts, offsets)

    def _lengths(self, texts: pa.Array, continued: bool) -> pa.Array:
        lengths = []
        for batch in blocks.iter_blocks(texts, _BYTES_PER_CALL):
            lengths += self.library.lengths(
                batch.to_numpy(zero_copy_only=False).tolist(), continued
            )
        return pa.array(lengths, pa.int64())


_get_token_counter = lru_cache(maxsize=1)(_TokenCounter)

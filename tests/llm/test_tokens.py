"""Tests that token ids and counts match the reference tokenizer libraries."""

import base64
import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from dailylake.llm import blocks, bpe, queries
from dailylake.llm.token_counts import TokenizerFile, count_texts, count_tokens
from tests.helpers import assert_same_rows, get_final_plan, make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, make_corpus_with_ids

TEXT_FRAGMENTS = [
    *" \n\t\r\xa0 　\x85\x1c'.,-1aAé中😀▁́",
    "  ",
    "'s",
    "the",
    " of",
    "<|endoftext|>",
    "</s>",
]
TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)


def make_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encoders(tokenizer_dir):
    encoders_by_name = {}
    for path in tokenizer_dir.glob("*.tiktoken"):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, path.read_text().splitlines())
        }
        encoders_by_name[path.stem] = bpe.Vocabulary.read(path), make_tiktoken_encoder(
            ranks
        )
    return encoders_by_name


@pytest.fixture(scope="module")
def counters(tokenizer_dir):
    def load_reference_encoder(path):
        if path.suffix == ".model":
            return SentencePieceProcessor(model_file=str(path)).encode
        tokenizer = Tokenizer.from_file(str(path))
        return lambda text: tokenizer.encode(text, add_special_tokens=False)

    paths = [*tokenizer_dir.glob("*.json"), *tokenizer_dir.glob("*.model")]
    return {
        path.name: (TokenizerFile.read(path), load_reference_encoder(path))
        for path in paths
    }


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
@settings(deadline=None, max_examples=60)
@given(texts=TEXTS, block_bytes=strategies.sampled_from([16, 1 << 20]))
def test_token_ids_match_tiktoken(encoders, name, texts, block_bytes):
    vocabulary, encode = encoders[name]
    assert bpe.encode_texts(
        pa.array(texts), vocabulary, block_bytes
    ).to_pylist() == list(map(encode, texts))


@pytest.mark.parametrize(
    "lead", ["a", "1", "\t"], ids=["letters", "digits", "white space"]
)
def test_character_classes_match_tiktoken_for_every_code_point(lead):
    # In this vocabulary `lead` merges with any following byte, so the ids show whether both are in the same pre-token.
    byte_tokens = [bytes([byte]) for byte in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*byte_tokens, *(lead.encode() + byte for byte in byte_tokens)]
        )
    }
    text = "".join(
        f"{lead}{chr(code_point)}\n."
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    token_ids = bpe.encode_texts(pa.array([text]), bpe.Vocabulary(ranks), 1 << 20)
    assert np.array_equal(token_ids.flatten(), make_tiktoken_encoder(ranks)(text))


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_when_later_merges_enable_earlier_ones(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(200)]
    token_ids = bpe.encode_texts(pa.array(texts), bpe.Vocabulary(ranks), 1 << 20)
    assert token_ids.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


def test_edge_case_and_duplicate_rows_round_trip_without_shuffle(spark, encoders):
    vocabulary, encode = encoders["byte_bpe_50k"]
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "a")]
    result_df = bpe.decode(
        bpe.encode(make_corpus_with_ids(spark, rows), vocabulary), vocabulary
    )
    expected = [
        (doc_id, encode(text or ""), (text or "").encode(), "extra")
        for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "token_ids", "decoded", "score"), expected
    )
    assert "Exchange" not in get_final_plan(result_df)
    assert bpe.decode(
        bpe.encode(make_corpus(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_unknown_ids_decode_to_null(spark, encoders):
    token_ids_df = make_df(
        spark,
        "token_ids array<int>",
        [(None,), ([64, None],), ([-1],), ([50256],), ([64],)],
    )
    assert_same_rows(
        bpe.decode(token_ids_df, encoders["byte_bpe_50k"][0]).select("decoded"),
        [(None,)] * 4 + [(b"a",)],
    )


def test_bpe_round_trip_job_covers_every_document(
    spark, corpus_dir, documents, encoders
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [(doc, encoders["byte_bpe_50k"][1](doc["text"])) for doc in documents]
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(doc["text"]),
        )
        for doc, ids in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@settings(deadline=None, max_examples=150)
@given(texts=TEXTS, block_bytes=strategies.sampled_from([16, 1 << 20]))
def test_splitting_preserves_token_counts(counters, name, texts, block_bytes):
    tokenizer, encode = counters[name]
    assert count_texts(pa.array(texts), tokenizer, block_bytes).to_pylist() == [
        len(encode(text)) for text in texts
    ]


def test_texts_are_not_split_when_tokens_span_spaces():
    model = models.BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")])
    tokenizer = TokenizerFile(".json", Tokenizer(model).to_str().encode())
    assert count_texts(pa.array(["a a", ""]), tokenizer, 16).to_pylist() == [1, 0]


def test_count_tokens_handles_edge_case_and_duplicate_rows(spark, counters):
    tokenizer, encode = counters["byte_bpe_50k.json"]
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "a")]
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(make_corpus_with_ids(spark, rows), tokenizer).select(
            "doc_id", "n_bytes", "n_tokens"
        ),
        expected,
    )
    assert count_tokens(make_corpus(spark, []), tokenizer).isEmpty()


def test_token_counts_job_covers_every_document(spark, corpus_dir, documents, counters):
    counts = [
        (doc, len(counters["byte_bpe_50k.json"][1](doc["text"]))) for doc in documents
    ]
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 512)
        for doc, count in counts
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


def test_blocks_are_balanced_by_bytes_not_row_count():
    sizes = np.array([1] * 1000 + [100] * 10 + [0] * 5)
    slices = list(blocks.balanced_slices(sizes, 500))
    assert [int(sizes[block].sum()) for block in slices] == [500] * 4
    assert slices[-1].stop == len(sizes)

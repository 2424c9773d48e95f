"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\n ",
    "a",
    "a ",
    "12 345 !?",
    "Tab\tand\x0bform\x0cfeed, no\xa0break em\x1cfield \x85 next\x00 nul",
    "It's  two spaces,   three <|endoftext|>  <|endoftext|> and </s> the end  ",
    "ÉTÉ İstanbul ǅ straße 😀😀 é ́ ▁ ▁▁a",
    "没有空格的句子" * 40,
    "a" * 3001,
    " " * 500 + "x",
    "line\n" * 3000,
    "a very long text, with many words. " * 6000,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "score label weight size node digest kept copies row salt chunks lang_pred n_tokens payload".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_corpus_with_ids(spark, enumerate(texts))


def make_corpus_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS), "0 AS `odd.name`"
    )


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def brute_force_near_duplicate_groups(
    texts: list[str | None], shingle_size: int, min_similarity: str
) -> list[tuple]:
    """Group texts into connected components by all-pairs Jaccard similarity.

    Return one tuple per text: (index, shingle count, lowest index in its group, whether it has that lowest index).
    """
    tokenized = map(words_of, texts)
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in tokenized
    ]
    groups, threshold = list(range(len(texts))), Fraction(min_similarity)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            groups[a] != groups[b]
            and (overlap := len(left & right))
            and overlap >= threshold * len(left | right)
        ):
            groups = [
                min(groups[a], groups[b]) if group in (groups[a], groups[b]) else group
                for group in groups
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]

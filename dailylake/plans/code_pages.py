"""Detect the most likely legacy code page of non-Unicode files from their bytes alone.

Detection uses a file's distinct words that contain non-ASCII bytes, since duplicates add no
information. The words are decoded with every candidate code page, and each decoding is scored against
every language that the code page supports, using letter frequencies and penalties for unlikely character
sequences. The best decoding is selected, and flagged as `doubtful` if its margin is small or its fit is poor.
"""

from collections.abc import Mapping
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.encodings import (
    LEGACY_CHARSET_CONF,
    FALLBACK_ENCODING,
    decode_code_page,
)
from dailylake.functions.languages import CODE_PAGES, LANGUAGES, letter_chances
from dailylake.functions.sql import literal, format_literals
from dailylake.operators.skew import broadcast_if_small
from dailylake.runtime import get_shuffle_partitions, materialize, unless_set
from dailylake.schemas import to_struct_type
from dailylake.sources.csv_files import with_encoding, with_text
from dailylake.sources.files import create_small_df
from dailylake.sources.inbox import read_file_contents, filter_table_files

# Flag a result as doubtful below this per-character log-likelihood margin, or above this ratio of unexpected characters.
MIN_CONFIDENCE_MARGIN = 0.1
MAX_UNEXPECTED_RATIO = 0.1

# Fallback probabilities for characters outside a language's alphabet: common symbols, letters, other symbols.
_COMMON_SYMBOL_PATTERN = r"[€£°ºª§©®–—‘’“”„«»…\xA0]"
_FOREIGN_CHAR_PROBABILITIES = (
    (_COMMON_SYMBOL_PATTERN, 5e-3),
    (r"[\p{IsHan}\p{IsHangul}]", 2e-6),
    (r"\p{L}", 2e-4),
    (r"\P{C}", 2e-5),
)
_CONTROL_CHAR_PROBABILITY = 1e-9

# Sequences that are rare in real words: a symbol between letters, uppercase after lowercase, lowercase
# after multiple uppercase letters, a run of accented letters, and Latin letters adjacent to another script.
_MISSPELLING_PATTERNS = (
    r"\p{L}[^\p{L}\p{M}\x00-\x7F’–—\xA0、。，]++\p{L}",
    r"\p{Ll}\p{Lu}|\p{Lu}{2}\p{Ll}",
    r"[\p{IsLatin}&&[^\x00-\x7F]]{3}",
    r"\p{IsLatin}[\p{L}&&\P{IsLatin}]|[\p{L}&&\P{IsLatin}]\p{IsLatin}",
)
_MISSPELLING_COST = 5

# Most legacy files use the fallback encoding, so any other decoding must beat it by this log-likelihood.
_LOG_PRIOR_BONUS = log(20)

_LETTER_PROBABILITY_SCHEMA = to_struct_type(
    {"language": "string", "letter": "string", "chance": "double"}
)


def guess_code_pages(inbox_df: DataFrame) -> DataFrame:
    """Return each table file's `encoding` and decoded `text`; a large file from a folder has one row per `part`.

    `guessed` is false when a byte-order mark or valid UTF-8 determines the encoding. Otherwise `margin`
    is the per-character log-likelihood difference between the selected decoding and the next distinct one.
    """
    return with_text(with_guessed_code_pages(filter_table_files(inbox_df))).selectExpr(
        "file_id",
        "part",
        "table_name",
        "encoding",
        "code_page IS NOT NULL AS guessed",
        "margin",
        "doubtful",
        "text",
    )


def with_guessed_code_pages(files: DataFrame) -> DataFrame:
    """Read table file contents, adding the detected `code_page`, `margin` and `doubtful` flag for legacy files."""
    parts_df = read_file_contents(files)
    detected_df = materialize(
        _select_code_pages(
            _count_letters(
                with_encoding(parts_df).where(f"encoding = '{FALLBACK_ENCODING}'")
            )
        )
    )
    joined_df = parts_df.drop("code_page", "doubtful").join(
        broadcast_if_small(detected_df, detected_df.count()), "file_id", "left"
    )
    return joined_df.fillna({"doubtful": False})


def with_known_code_pages(files: DataFrame, by_table: Mapping[str, str]) -> DataFrame:
    """Read table file contents, adding the `code_page` (a Java charset name) configured for each table's legacy files."""
    cases = " ".join(
        f"WHEN {literal(table)} THEN {literal(charset)}"
        for table, charset in by_table.items()
    )
    return read_file_contents(files).withColumn(
        "code_page", F.expr(f"CASE table_name {cases} END")
    )


def _count_letters(legacy_df: DataFrame) -> DataFrame:
    """Count occurrences (`uses`) of each non-ASCII `letter` per file and code page index (`preference`).

    An empty `letter` counts misspellings, and a null `letter` counts words that the code page cannot decode.
    """
    # No code page uses a byte below 0x40 within a multi-byte character, so these bytes are safe delimiters.
    word_pattern = r"(?<![\x40-\xFF])[\x40-\x7F]*+[\x40-\xFF]+"
    words_df = legacy_df.selectExpr(
        "file_id",
        f"explode(regexp_extract_all(decode(file_bytes, '{FALLBACK_ENCODING}'), r'{word_pattern}', 0))",
    )
    candidates_df = (
        words_df.toDF("file_id", "word")
        .distinct()
        .repartition(get_shuffle_partitions(legacy_df.sparkSession))
    )
    candidates_df = candidates_df.selectExpr(
        "*", f"posexplode(array({format_literals(CODE_PAGES)})) AS (preference, page)"
    )
    with unless_set(legacy_df.sparkSession, LEGACY_CHARSET_CONF):
        decoded_df = candidates_df.selectExpr(
            "*",
            f"{decode_code_page(f'encode(word, {FALLBACK_ENCODING!r})', 'page')} AS reading",
        )
    misspelling_count_expr = " + ".join(
        f"regexp_count(reading, r'{pattern}')" for pattern in _MISSPELLING_PATTERNS
    )
    letters_expr = rf"concat(regexp_extract_all(reading, r'[^\x00-\x7F]', 0), array_repeat('', {misspelling_count_expr}))"
    letters_df = decoded_df.selectExpr(
        "file_id", "preference", f"explode_outer({letters_expr}) AS letter"
    )
    return letters_df.groupBy(*letters_df.columns).agg(F.expr("count(*) AS uses"))


def _select_code_pages(letter_counts_df: DataFrame) -> DataFrame:
    probability_rows = [
        (language, *entry)
        for language in LANGUAGES
        for entry in letter_chances(language).items()
    ]
    probabilities_df = create_small_df(
        letter_counts_df.sparkSession, _LETTER_PROBABILITY_SCHEMA, probability_rows
    )
    language_arrays = ", ".join(
        f"array({format_literals(languages)})" for languages in CODE_PAGES.values()
    )
    fallback_cases = " ".join(
        f"WHEN letter RLIKE r'{pattern}' THEN {probability}D"
        for pattern, probability in _FOREIGN_CHAR_PROBABILITIES
    )
    cost_expr = f"if(letter = '', {_MISSPELLING_COST}, -ln(coalesce(chance, CASE {fallback_cases} ELSE {_CONTROL_CHAR_PROBABILITY}D END)))"
    is_unexpected = f"letter <> '' AND chance IS NULL AND NOT letter RLIKE r'{_COMMON_SYMBOL_PATTERN}'"
    scores_df = (
        letter_counts_df.selectExpr(
            "*", f"explode(array({language_arrays})[preference]) AS language"
        )
        .join(F.broadcast(probabilities_df), ["language", "letter"], "left")
        .groupBy("file_id", "preference", "language")
        .agg(
            F.expr(f"sum(uses * cast({cost_expr} AS decimal(8, 3))) AS cost"),
            F.expr("sum(if(letter = '', 0, uses)) AS letters"),
            F.expr(f"sum(if({is_unexpected}, uses, 0)) AS strange"),
            F.expr("bit_xor(xxhash64(letter, uses)) AS reading"),
            F.expr("every(letter IS NOT NULL) AS readable"),
        )
        .where("readable")
        .withColumn(
            "cost", F.expr(f"cost - if(preference = 0, {_LOG_PRIOR_BONUS:.3f}, 0)")
        )
    )
    runner_up_expr = (
        "get(filter(ranked, other -> other.reading <> ranked[0].reading), 0)"
    )
    return (
        scores_df.groupBy("file_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(cost, preference, reading, letters, strange))) AS ranked"
            )
        )
        .selectExpr("file_id", "ranked[0] AS best", f"{runner_up_expr} AS rival")
        .withColumn(
            "margin", F.expr("try_divide(double(rival.cost - best.cost), best.letters)")
        )
        .selectExpr(
            "file_id",
            f"array({format_literals(CODE_PAGES)})[best.preference] AS code_page",
            "margin",
            f"coalesce(margin < {MIN_CONFIDENCE_MARGIN}, false) OR best.strange > {MAX_UNEXPECTED_RATIO} * best.letters AS doubtful",
        )
    )

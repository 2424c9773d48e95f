"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

Text is tokenized into words, and a k-mer is `k` consecutive words. A k-mer is a closed syncmer
if its minimum-hash s-mer (substring of `s` words) is at its start or end
(Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers", PeerJ 2021).
Selection depends only on the k-mer itself, so a passage has the same anchors in every text that
contains it. About 2 / (k - s + 1) of all k-mers are selected, and consecutive syncmers overlap.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K, S = 14, 2

# Matches a word and its terminating character, up to 24 characters. In the scripts from Thai to Hangul,
# most of which use no spaces, every character ends a word. The matches cover the entire text.
WORD_PATTERN = r"(?s)[^\x00-\x20\u0E00-\uD7FF]{0,23}."


def anchors(text: Column, k: int = K, s: int = S) -> Column:
    """Return the anchor k-mers of the full text as structs of `position` (zero-based word offset) and `hash`.

    The first and last k-mers are included along with the syncmers, so every character is covered.
    An s-mer tied for the minimum hash qualifies. A text of up to `k` words yields a single anchor,
    as do null and empty texts, which are treated as equal.
    """
    if not 0 < s < k:
        raise ValueError(
            "the inner substring must be shorter than the k-mer and not empty"
        )
    max_offset = k - s

    def hash_smers(words: Column) -> Column:
        return F.transform(
            words,
            lambda word, i: F.xxhash64(
                word, *(F.get(words, i + n) for n in range(1, s))
            ),
        )

    def select_anchors(smer_hashes: Column) -> Column:
        def is_closed_syncmer(i: Column) -> Column:
            inner_hashes = [smer_hashes[i + n] for n in range(1, max_offset)]
            return _let(
                F.least(smer_hashes[i], smer_hashes[i + max_offset]),
                lambda end_hash: _is_minimum(end_hash, inner_hashes),
            )

        def build_anchor(i: Column) -> Column:
            covering_hashes = (
                F.get(smer_hashes, i + n)
                for n in (*range(0, max_offset, s), max_offset)
            )
            return F.struct(
                i.alias("position"), F.xxhash64(*covering_hashes).alias("hash")
            )

        first, last = F.lit(0), F.size(smer_hashes) - k
        interior = F.when(
            last > 1, F.filter(F.sequence(first + 1, last - 1), is_closed_syncmer)
        ).otherwise(F.array())
        positions = F.when(
            last > 0, F.concat(F.array(first), interior, F.array(last))
        ).otherwise(F.array(first))
        return F.transform(positions, build_anchor)

    return _let(
        _let(
            F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0),
            hash_smers,
        ),
        select_anchors,
    )


def format_anchors(anchors_col: Column) -> Column:
    """Format anchors as space-separated `position:hash` pairs with hexadecimal hashes."""
    return F.array_join(
        F.transform(
            anchors_col, lambda a: F.concat(a["position"], F.lit(":"), F.hex(a["hash"]))
        ),
        " ",
    )


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, from 0 to 1."""
    return F.size(F.array_intersect(left["hash"], right["hash"])) / F.size(
        F.array_union(left["hash"], right["hash"])
    )


def with_fingerprints(docs: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Add the `anchors` of the full `text` and their string representation, `fingerprint`.

    Identical texts get identical values. Rows are processed independently, without a shuffle.
    """
    return docs.withColumn("anchors", anchors(F.col("text"), k, s)).withColumn(
        "fingerprint", format_anchors(F.col("anchors"))
    )


def find_shared_passages(pairs: DataFrame, k: int = K) -> DataFrame:
    """Find the passages shared by each text pair, given `pair_id`, `anchors` and `other_anchors`.

    Anchors that occur exactly once in each text are matched. Overlapping matches with the same
    shift are merged into a passage with `pair_id`, `start`, `other_start`, `n_anchors` and
    `last_start`, the position of its final k-mer. Pairs with no matches produce no rows.
    """
    sides = pairs.selectExpr(
        "pair_id", "posexplode(array(anchors, other_anchors)) AS (side, found)"
    )
    position_aggs = [
        f"{agg}(if(side = {side}, position, NULL)) AS {agg}_{side}"
        for agg in ("min", "max")
        for side in (0, 1)
    ]
    matches = (
        sides.selectExpr("pair_id", "side", "inline(found)")
        .groupBy("pair_id", "hash")
        .agg(*map(F.expr, position_aggs))
        .where("min_0 = max_0 AND min_1 = max_1")
        .selectExpr("pair_id", "min_0 AS position", "min_1 - min_0 AS shift")
    )
    shift_window = Window.partitionBy("pair_id", "shift").orderBy("position")
    return (
        matches.withColumn(
            "opens", F.col("position") - F.lag("position").over(shift_window) > k
        )
        .withColumn("passage", F.count_if("opens").over(shift_window))
        .groupBy("pair_id", "shift", "passage")
        .agg(
            F.expr("min(position) AS start"),
            F.expr("max(position) AS last_start"),
            F.expr("count(*) AS n_anchors"),
        )
        .selectExpr(
            "pair_id",
            "start",
            "start + shift AS other_start",
            "last_start",
            "n_anchors",
        )
    )


def _is_minimum(value: Column, others: list[Column]) -> Column:
    """Check that `value` is <= all `others`. The ANDs are right-nested to short-circuit at the first smaller value."""
    return reduce(
        lambda acc, other: (value <= other) & acc, reversed(others), F.lit(True)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]

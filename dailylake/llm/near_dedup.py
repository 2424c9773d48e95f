"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

Each distinct shingle set is a node, indexed under every (coordinate, value) pair of its signature.
Two nodes must collide in T posting lists to be compared, so each node can skip its T - 1 longest
lists and still find every candidate in the remaining ones (its prefix). This prunes the long lists
caused by boilerplate. Collisions are counted in the prefixes, pairs that can still reach T are
checked against their full signatures, and those that do are verified on their shingle sets (Li,
Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008).

Only short posting lists are expanded into pairs. Long lists that remain in a prefix, such as those
of a large near-duplicate cluster, are handled by `crowds`, which finds the same connected
components without enumerating their pairs.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.llm import blocks
from dailylake.llm.crowds import find_dense_edges
from dailylake.llm.selection import select_one_per_group
from dailylake.llm.shingles import FULL_SKETCH_SCHEMA, SKETCH_SCHEMA, NearDuplicateRule
from dailylake.operators.components import connected_components
from dailylake.operators.skew import broadcast_if_small, lookup_join, with_group_totals
from dailylake.runtime import store, tidy

# Extend the prefix by this many short posting lists so that random collisions do not produce candidates.
_EXTRA_POSTING_LISTS = 3

_TEXT_KEY_EXPR = "xxhash64(text)"


def find_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule(), **options
) -> DataFrame:
    """Group documents that match under `rule`, directly or transitively.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the group) and `kept` (whether
    the row has that id) for each row. Null texts and texts with no words never match. Duplicate
    rows are all returned, with identical results. `component_id` is null only if every id in the
    group is null. The `short_list` and `block_shingles` options tune execution without changing
    the result.
    """
    return _near_groups(docs, rule, **options).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule(), **options
) -> DataFrame:
    """Keep one full row of `docs` per `find_near_duplicates` group, even if several share its minimum id.

    Rows with no words are all kept, unless they duplicate both the id and the text of another row.
    """
    return select_one_per_group(
        docs, _near_groups(docs, rule, **options), _TEXT_KEY_EXPR
    )


@tidy
def _near_groups(
    docs: DataFrame,
    rule: NearDuplicateRule,
    short_list: int = 16,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return the `find_near_duplicates` result plus `group_key` and `text_key` to disambiguate duplicate ids."""
    sketch = blocks.map_text_blocks(
        docs.sparkSession, rule.sketch, SKETCH_SCHEMA, 2 * blocks.MEGABYTE
    )
    sketches = docs.select(
        "doc_id", F.expr(_TEXT_KEY_EXPR).alias("text_key"), sketch.alias("sketch")
    )
    sketches = sketches.selectExpr(
        "monotonically_increasing_id() AS serial", "doc_id", "text_key", "sketch.*"
    )
    sketches = store(sketches, "sketches")
    doc_nodes = with_group_totals(
        sketches.drop("signature"), ["digest"], "serial", node=("min", "serial")
    )
    doc_nodes = store(
        doc_nodes.withColumn("node", F.expr("if(n_shingles = 0, serial, node)")), "rows"
    )
    nodes = doc_nodes.where("serial = node")

    signatures = sketches.selectExpr("serial AS node", "signature").join(
        nodes.select("node"), "node"
    )
    prefixes = store(_build_prefix_postings(signatures, rule, short_list), "prefixes")
    dense_postings = prefixes.where(f"length > {short_list} AND rank >= {rule.matches}")
    pairs = store(
        _find_candidate_pairs(prefixes.where(f"length <= {short_list}"), rule), "pairs"
    )
    candidate_nodes = dense_postings.select("node", "family").union(
        pairs.selectExpr("explode(array(a, b))", "NULL")
    )
    candidate_nodes = nodes.join(
        candidate_nodes.groupBy("node").agg(F.expr("max(family) AS family")), "node"
    )
    shingle_sets = store(
        _compute_shingle_sets(docs, store(candidate_nodes, "compared"), rule), "sets"
    )
    dense_edges = find_dense_edges(
        dense_postings.select("node", "entry"), shingle_sets, rule, block_shingles
    )
    components = connected_components(
        dense_edges.union(_verify_pairs(pairs, shingle_sets, rule))
    )

    labelled = lookup_join(doc_nodes, components, ["node"], "left").withColumn(
        "group_key", F.coalesce("component", "node")
    )
    labelled = store(
        labelled.select("serial", "doc_id", "text_key", "n_shingles", "group_key"),
        "labelled",
    )
    with_component_id = with_group_totals(
        labelled, ["group_key"], "serial", component_id=("min", "doc_id")
    )
    return with_component_id.selectExpr("*", "doc_id <=> component_id AS kept").drop(
        "serial"
    )


def _build_prefix_postings(
    signatures: DataFrame, rule: NearDuplicateRule, short_list: int
) -> DataFrame:
    """Return each node's prefix postings with the posting list's `length` and `rank` (longest first).

    Single-node lists cannot produce a pair and are dropped. `long_lists` counts a node's long
    lists, and `family` is the most frequent minimum node among them, so near duplicates tend to
    share a `family`.
    """
    postings = signatures.selectExpr("node", "explode(signature) AS entry")
    list_stats = postings.groupBy("entry").agg(
        F.expr("count(*) AS length"), F.expr("min(node) AS leader")
    )
    rank_window = "PARTITION BY node ORDER BY length DESC, entry"
    full_window = (
        f"{rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    ranked = lookup_join(
        postings, list_stats.where("length > 1"), ["entry"]
    ).selectExpr(
        "*",
        f"row_number() OVER ({rank_window}) AS rank",
        f"count_if(length > {short_list}) OVER ({full_window}) AS long_lists",
        f"mode(if(length > {short_list}, leader, NULL), true) OVER ({full_window}) AS family",
    )
    return ranked.where(f"rank >= {rule.matches - _EXTRA_POSTING_LISTS}").drop("leader")


def _find_candidate_pairs(postings: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return pairs `(a, b)` from short posting lists that could reach `rule.matches`, allowing for uncounted lists."""
    left = postings.selectExpr("entry", "node AS a", "long_lists AS long_a")
    right = postings.selectExpr("entry", "node AS b", "long_lists AS long_b")
    pair_counts = left.join(right, "entry").where("a < b").groupBy("a", "b")
    pair_counts = pair_counts.agg(
        F.expr("count(*) AS collisions"),
        F.expr("min(least(long_a, long_b)) AS long_lists"),
    )
    n_skipped = max(rule.matches - _EXTRA_POSTING_LISTS - 1, 0)
    return pair_counts.where(
        f"collisions + greatest(long_lists, {n_skipped}) >= {rule.matches}"
    ).select("a", "b")


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Recompute the shingle sets for `nodes`, which is cheaper than storing them for all documents."""
    node_lookup = broadcast_if_small(
        nodes.selectExpr("doc_id AS wanted", "digest AS expected", "node", "family"),
        nodes.count(),
    )
    sketch = blocks.map_text_blocks(
        docs.sparkSession, partial(rule.sketch, with_shingles=True), FULL_SKETCH_SCHEMA
    )
    texts = docs.select("doc_id", "text").join(node_lookup, F.expr("doc_id <=> wanted"))
    shingle_sets = texts.select(
        "node", "family", "expected", F.inline_outer(F.array(sketch))
    )
    return (
        shingle_sets.where("digest = expected")
        .drop("digest", "expected")
        .dropDuplicates(["node"])
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    for side in "ab":
        side_sets = shingle_sets.selectExpr(
            f"node AS {side}",
            f"signature AS signature_{side}",
            f"shingles AS shingles_{side}",
        )
        pairs = lookup_join(pairs, side_sets, [side])
    intersection_size = F.expr("bigint(size(array_intersect(shingles_a, shingles_b)))")
    signature_matches = pairs.where(
        f"size(array_intersect(signature_a, signature_b)) >= {rule.matches}"
    )
    return signature_matches.where(
        rule.is_reached(intersection_size, F.size("shingles_a") + F.size("shingles_b"))
    ).select("a", "b")

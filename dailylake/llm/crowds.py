"""Find near-duplicate edges within long posting lists without enumerating all pairs.

Nodes that share long lists are grouped into families, which are split into blocks of bounded size.
Each tile (one block or a pair of blocks) emits only enough edges to preserve its connected components.

1. Compare the nodes of each block with each other and with a few pivots replicated to every block of
   the family. A near-duplicate cluster of any size gets a single label in linear time.
2. Prune nodes that have too many unique shingles to match any other node. This keeps templated
   pages linear too: each is either pruned or linked to the shortest one, which is a pivot.
3. Resolve lists that still span multiple labels and blocks by comparing their families' blocks
   pairwise. Nodes with a dominant label now form their own family, whose blocks need not be
   compared with each other, so only the remaining nodes are compared against all the others.

Family assignment affects only performance. Every pair of nodes that shares a list is covered.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.llm import blocks
from dailylake.llm.shingles import NearDuplicateRule
from dailylake.operators.skew import lookup_join
from dailylake.runtime import get_shuffle_partitions, store

_PIVOTS = 8

_HOME_BLOCK = "pmod(xxhash64(node, 1), blocks)"


def find_dense_edges(
    postings: DataFrame,
    sketches: DataFrame,
    rule: NearDuplicateRule,
    block_shingles: int,
) -> DataFrame:
    """Return edges `(a, b)` that transitively connect any two nodes that satisfy `rule` and share a posting `entry`.

    `sketches` must contain the full sketch and a non-negative `family` for each of these nodes.
    """
    if postings.isEmpty():
        return postings.selectExpr("node AS a", "node AS b")
    block_count = F.expr(
        f"ceil(sum(n_shingles + {rule.coordinates}) / {block_shingles}) AS blocks"
    )
    sketches = sketches.where("family IS NOT NULL")
    labelled = store(_cluster_within_blocks(sketches, rule, block_count), "labelled")
    edges = labelled.selectExpr("node AS a", "label AS b")
    members = labelled.where("at_home")
    family_pairs = store(
        _candidate_cluster_pairs(postings.join(members, "node")), "meetings"
    )
    if family_pairs.isEmpty():
        return edges
    unresolved = lookup_join(
        members, family_pairs.select("family").distinct(), ["family"]
    )
    postings = store(
        _filter_candidate_postings(postings, unresolved, sketches, rule), "linkable"
    )
    family_pairs = store(_candidate_cluster_pairs(postings), "meetings")
    if family_pairs.isEmpty():
        return edges
    members = postings.drop("entry").distinct()
    return edges.union(
        store(
            _across_blocks(
                members, family_pairs, sketches.drop("family"), rule, block_count
            ),
            "links",
        )
    )


def _cluster_within_blocks(
    members: DataFrame, rule: NearDuplicateRule, block_count: Column
) -> DataFrame:
    """Cluster each block, returning a node's `label` and updated `family` for every `tile` it is assigned to."""

    def label_tile(tile: pa.Table) -> pa.Table:
        # Sort pivots first so that nodes connected to a pivot get the same label in every tile.
        tile = tile.sort_by([("is_pivot", "descending"), ("node", "ascending")])
        labels = tile["node"].to_numpy()[
            _min_connected_labels(tile, np.arange(len(tile)), np.zeros(len(tile)), rule)
        ]
        _, inverse, counts = np.unique(labels, return_inverse=True, return_counts=True)
        # A negative family id marks a family whose nodes all have the same label.
        families = np.where(
            4 * counts[inverse] > max(len(tile), 4 * _PIVOTS),
            -1 - labels,
            tile["family"].to_numpy(),
        )
        projected = tile.select(["node", "n_shingles", "tile", "at_home"])
        return projected.append_column("label", pa.array(labels)).append_column(
            "family", pa.array(families)
        )

    pivot_exprs = ", ".join(
        f"min(if(pmod(xxhash64(node, 2), {_PIVOTS}) = {n}, node, NULL))"
        for n in range(_PIVOTS)
    )
    shortest_node_expr = "min_by(node, shiftleft(n_shingles, 31) + pmod(xxhash64(node), shiftleft(1L, 31)))"
    families = members.groupBy("family").agg(
        block_count, F.expr(f"array({pivot_exprs}, {shortest_node_expr}) AS pivots")
    )
    target_blocks_expr = f"if(is_pivot, sequence(0, blocks - 1), array({_HOME_BLOCK}))"
    assignments = (
        lookup_join(members, families, ["family"])
        .selectExpr("*", "array_contains(pivots, node) <=> true AS is_pivot")
        .selectExpr("*", f"explode({target_blocks_expr}) AS block")
        .selectExpr(
            "*",
            "concat(family, '/', block) AS tile",
            f"block = {_HOME_BLOCK} AS at_home",
        )
        .select(*members.columns, "is_pivot", "tile", "at_home")
    )
    return _apply_per_tile(
        assignments,
        label_tile,
        "node long, n_shingles long, tile string, at_home boolean, label long, family long",
    )


def _filter_candidate_postings(
    postings: DataFrame,
    members: DataFrame,
    sketches: DataFrame,
    rule: NearDuplicateRule,
) -> DataFrame:
    """Join `postings` to `members` and prune those whose similarity upper bound is below the threshold.

    A node's unique shingles (`own`) cannot be in the intersection, and any match adds at least the
    list's minimum unique count (`fewest`) to the union. The bound never rejects a true match.
    """
    shingle_counts = _count_nodes_per_shingle(
        sketches.join(members.select("node", "tile"), "node")
    )
    unique_counts = (
        shingle_counts.where("holders = 1")
        .groupBy("node")
        .agg(F.expr("count(*) AS own"))
    )
    candidates = postings.join(
        store(
            members.join(unique_counts, "node", "left").fillna({"own": 0}), "members"
        ),
        "node",
    )
    min_unique_counts = candidates.groupBy("entry").agg(F.expr("min(own) AS fewest"))
    can_match = rule.is_reached(
        F.expr("n_shingles - own"), F.expr("2 * n_shingles - own + fewest")
    )
    return (
        lookup_join(candidates, min_unique_counts, ["entry"])
        .where(can_match)
        .drop("own", "fewest")
    )


def _count_nodes_per_shingle(assignments: DataFrame) -> DataFrame:
    """Return each distinct `shingle`, the number of nodes containing it (`holders`) and one such `node`.

    Nodes in a tile share most of their shingles, so counts are pre-aggregated by tile. A shared
    shingle then produces one row per tile instead of one per node.
    """

    def count_shingles(tile: pa.Table) -> pa.Table:
        shingle_sets = tile["shingles"].combine_chunks()
        shingles, first_indices, counts = np.unique(
            shingle_sets.flatten().to_numpy(), return_index=True, return_counts=True
        )
        nodes = tile["node"].take(
            shingle_sets.value_parent_indices().take(first_indices)
        )
        return pa.table({"shingle": shingles, "node": nodes, "holders": counts})

    tile_counts = _apply_per_tile(
        assignments.select("tile", "node", "shingles"),
        count_shingles,
        "shingle long, node long, holders long",
    )
    return tile_counts.groupBy("shingle").agg(
        F.expr("min(node) AS node"), F.expr("sum(holders) AS holders")
    )


def _candidate_cluster_pairs(postings: DataFrame) -> DataFrame:
    """Return the `(family, other)` pairs that share a posting list spanning multiple labels and tiles.

    Self-pairs are included, except for single-label (negative) families.
    """
    aggs = [(agg, name) for name in ("label", "tile") for agg in ("min", "max")]
    unresolved = (
        postings.groupBy("entry", "family")
        .agg(*(F.expr(f"{agg}({name}) AS {agg}_{name}") for agg, name in aggs))
        .withColumns(
            {
                f"{agg}_{name}": F.expr(
                    f"{agg}({agg}_{name}) OVER (PARTITION BY entry)"
                )
                for agg, name in aggs
            }
        )
        .where("min_label < max_label AND min_tile < max_tile")
    )
    pairs = unresolved.select("entry", "family").join(
        unresolved.selectExpr("entry", "family AS other"), "entry"
    )
    return pairs.where("family <> other OR family >= 0").drop("entry").distinct()


def _across_blocks(
    members: DataFrame,
    family_pairs: DataFrame,
    sketches: DataFrame,
    rule: NearDuplicateRule,
    block_count: Column,
) -> DataFrame:
    """Compare every pair of blocks for each family pair and return edges between connected labels."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        node_labels = tile["label"].to_numpy()
        labels, first_indices = np.unique(node_labels, return_index=True)
        min_labels = _min_connected_labels(
            tile, node_labels, tile["side"].to_numpy(), rule
        )[first_indices]
        return pa.table(
            {"a": labels[labels != min_labels], "b": min_labels[labels != min_labels]}
        )

    sizes = store(members.groupBy("family").agg(block_count), "families")
    block_targets = lookup_join(
        lookup_join(family_pairs, sizes, ["family"]),
        sizes.toDF("other", "other_blocks"),
        ["other"],
    )
    block_targets = block_targets.selectExpr(
        "family", "other", "other_blocks", "explode(sequence(0, blocks - 1)) AS block"
    )
    assignments = (
        lookup_join(members, sizes, ["family"])
        .withColumn("block", F.expr(_HOME_BLOCK))
        .join(block_targets, ["family", "block"])
        .selectExpr("*", "explode(sequence(0, other_blocks - 1)) AS other_block")
        .selectExpr(
            "node",
            "label",
            "concat(family, '/', block) AS own",
            "concat(other, '/', other_block) AS met",
        )
        .withColumn("side", F.expr("int(own > met) - int(own < met)"))
        .selectExpr(
            "node",
            "label",
            "side",
            "concat(least(own, met), ' ', greatest(own, met)) AS tile",
        )
    )
    return _apply_per_tile(
        lookup_join(assignments, sketches, ["node"]), find_tile_edges, "a long, b long"
    )


def _apply_per_tile(
    df: DataFrame, tile_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `tile_fn` to each tile, repartitioning across all tasks because tiles are expensive for their size."""
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(tile_fn, schema)
    )


def _min_connected_labels(
    tile: pa.Table, labels: np.ndarray, sides: np.ndarray, rule: NearDuplicateRule
) -> np.ndarray:
    """Return the minimum label in each node's connected component within the tile.

    In a two-block tile, `sides` are 1 and -1 and only nodes on opposite sides are compared. A pair
    is skipped if it is already connected, has too few matching signature coordinates, or has too
    many shingles that occur in no other node of the tile.
    """
    labels = labels.copy()
    sizes = tile["n_shingles"].to_numpy()
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    encoded = tile["shingles"].combine_chunks().flatten().dictionary_encode()
    shingles = encoded.indices.to_numpy()
    offsets = blocks.sizes_to_offsets(sizes)
    max_overlap = blocks.segment_sums(np.bincount(shingles)[shingles] > 1, offsets)
    in_node = np.zeros(len(encoded.dictionary), bool)
    for node in range(len(tile) - 1):
        remaining = slice(node + 1, None)
        candidates = (
            node
            + 1
            + np.flatnonzero(
                (labels[remaining] != labels[node]) & (sides[remaining] == -sides[node])
            )
        )
        candidates = candidates[
            rule.is_reached(
                np.minimum(max_overlap[candidates], max_overlap[node]),
                sizes[candidates] + sizes[node],
            )
        ]
        candidates = candidates[
            np.count_nonzero(signatures[candidates] == signatures[node], axis=1)
            >= rule.matches
        ]
        if not len(candidates):
            continue
        node_shingles = shingles[offsets[node] : offsets[node + 1]]
        in_node[node_shingles] = True
        hits = in_node[
            shingles[blocks.expand_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_node[node_shingles] = False
        overlap = np.add.reduceat(
            hits, blocks.sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        merged_labels = np.append(
            labels[
                candidates[rule.is_reached(overlap, sizes[candidates] + sizes[node])]
            ],
            labels[node],
        )
        labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return labels

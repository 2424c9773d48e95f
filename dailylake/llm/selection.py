"""Select documents by id or id range without unnecessarily shuffling their text."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.sql import identifier
from dailylake.operators.skew import broadcast_if_small
from dailylake.runtime import store


def select_one_per_group(
    docs: DataFrame, decisions: DataFrame, text_key_expr: str
) -> DataFrame:
    """Return one full row of `docs` per `group_key` in `decisions`, chosen from the rows marked `kept`.

    `decisions` has one row per row of `docs`, with its `doc_id` and its `text_key`, the value of
    the SQL expression `text_key_expr`. Most rows are resolved by id alone. Rows with a duplicate
    or null id are disambiguated by text, with a hash of all columns as the final tiebreaker.
    """
    id_stats = decisions.groupBy("doc_id").agg(
        F.expr("any(kept) AS kept"), F.expr("count(*) AS uses")
    )
    excluded = store(
        id_stats.where("NOT kept OR uses > 1 OR doc_id IS NULL").drop("uses"),
        "verdicts",
    )
    n_excluded, n_ambiguous = excluded.selectExpr("count(*)", "count_if(kept)").first()
    excluded_ids = broadcast_if_small(excluded.select("doc_id"), n_excluded)
    resolved_by_id = docs.where("doc_id IS NOT NULL").join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    if not n_ambiguous:
        return resolved_by_id
    selected_keys = (
        decisions.where("kept")
        .groupBy("group_key")
        .agg(F.expr("min(struct(doc_id, text_key)) AS winner"))
    )
    selected_keys = store(
        selected_keys.join(
            excluded.where("kept"), F.expr("winner.doc_id <=> doc_id"), "semi"
        ),
        "winners",
    )
    packed = docs.select(
        F.struct(*map(identifier, docs.columns)).alias("row"),
        F.expr(f"struct(doc_id, {text_key_expr} AS text_key) AS winner"),
    )
    matched = packed.join(
        broadcast_if_small(selected_keys.select("winner"), selected_keys.count()),
        "winner",
        "semi",
    )
    return resolved_by_id.union(
        matched.groupBy("winner")
        .agg(F.expr("min_by(row, md5(to_json(row))) AS row"))
        .select("row.*")
    )


def bucket_index(value_expr: str, upper_bounds: Sequence[int]) -> str:
    """Build a SQL binary search that counts the ascending `upper_bounds` below `value_expr` (0 for null)."""
    bounds_expr = f"from_json('{json.dumps(list(upper_bounds))}', 'array<long>')"
    steps = ", ".join(
        str(1 << bit) for bit in range(len(upper_bounds).bit_length(), -1, -1)
    )
    return f"aggregate(array({steps}), 0, (n, step) -> if(get({bounds_expr}, n + step - 1) < {value_expr}, n + step, n))"

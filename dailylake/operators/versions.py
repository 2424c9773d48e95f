"""Deduplicate resent and corrected records, keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.numbers import finite_or_null
from dailylake.functions.sql import identifier, quote_identifiers


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return rows.selectExpr(
        *(
            (
                f"{finite_or_null(identifier(name))} AS {identifier(name)}"
                if dtype == "double"
                else identifier(name)
            )
            for name, dtype in rows.dtypes
        )
    )


def latest_rows(rows: DataFrame, key: str, ties: Sequence[str] = ()) -> DataFrame:
    """Return the full row with the latest `ingest_date` for each non-null `key`.

    Ties are broken by the greatest values in the `ties` columns, then in the remaining columns in
    order; nulls rank lowest and non-finite numbers become null. Deduplication uses an aggregate,
    so keys with many versions are reduced before the shuffle, and deduplicating incrementally
    gives the same result as a single pass.
    """
    ordering_cols = [
        name
        for name in dict.fromkeys(["ingest_date", *ties, *rows.columns])
        if name != key
    ]
    return (
        nullify_non_finite(rows)
        .where(f"{identifier(key)} IS NOT NULL")
        .groupBy(key)
        .agg(F.expr(f"max(struct({quote_identifiers(ordering_cols)})) AS latest"))
        .selectExpr(
            *(
                identifier(name) if name == key else f"latest.{identifier(name)}"
                for name in rows.columns
            )
        )
    )

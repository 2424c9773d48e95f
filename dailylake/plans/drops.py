"""Landing zone health checks: daily batch volumes and data profiles."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.csv import inferred_type
from dailylake.functions.moments import day_folder, date_range
from dailylake.functions.numbers import finite_or_null
from dailylake.functions.sql import (
    identifier,
    quote_identifiers,
    literal,
    format_literals,
)
from dailylake.schemas import RECORD_ID_COLUMNS
from dailylake.sources.columns import UndeclaredColumn, ColumnCatalog, TableColumns
from dailylake.sources.landing import LandingZone, Tables

BATCH_KEY = ("table_name", "ingest_date")

# 2^14 registers give a standard error of 0.8% in at most 16 kB per sketch.
_SKETCH_BITS = 14

# High-cardinality order, delivery and payment ids: unlike stores or amounts, they are nearly unique within a batch.
_ID_COLUMNS = frozenset(
    {*RECORD_ID_COLUMNS.values(), "delivery_order_id", "payment_order_id"}
)

_VALUE_KEY = ("ingest_date", "place", "id", "number", "text")


def _union_per_table(
    tables: Tables, transform: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            transform(name, df).selectExpr(f"{literal(name)} AS table_name", "*")
            for name, df in tables.items()
        ),
    )


def batch_row_counts(tables: Tables) -> DataFrame:
    """Return the `row_count` of each batch."""
    ingest_dates = _union_per_table(tables, lambda _, df: df.select("ingest_date"))
    return ingest_dates.groupBy(*BATCH_KEY).agg(F.expr("count(*) AS row_count"))


def batch_calendar(tables: Tables) -> DataFrame:
    """Return one row per table and date from the first batch to the last, to expose missing batches."""
    row_counts = batch_row_counts(tables)
    date_spine = (
        row_counts.agg(
            F.expr("min(if(row_count > 0, ingest_date, NULL)) AS first"),
            F.expr("max(ingest_date) AS last"),
        )
        .select(F.explode(date_range("first", "last")).alias("ingest_date"))
        .selectExpr(
            f"explode(array({format_literals(tables)})) AS table_name", "ingest_date"
        )
        .withColumn("folder", day_folder("ingest_date"))
    )
    return date_spine.join(row_counts, list(BATCH_KEY), "left").selectExpr(
        *BATCH_KEY,
        "folder",
        "coalesce(row_count, 0) AS row_count",
        "max(if(row_count > 0, ingest_date, NULL)) OVER (PARTITION BY table_name ORDER BY ingest_date)"
        " AS last_drop_date",
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Compute the missing count, exact distinct count, min and max of each column in each batch.

    For strings, min and max refer to length. They are null for ids, where they have no meaning.

    A task keeps every distinct value it sees in memory, so each of the `_ID_COLUMNS` is counted in a
    separate scan. Each scan reads only its own columns and the ingest date.
    """

    def profile_table(_: str, df: DataFrame) -> DataFrame:
        profiles = [
            _profile_value_counts(_id_counts(df, name), [name])
            for name in df.columns
            if name in _ID_COLUMNS
        ]
        if other_columns := [
            name for name in df.columns if name not in (*_ID_COLUMNS, "ingest_date")
        ]:
            profiles.append(
                _profile_value_counts(_value_counts(df, other_columns), other_columns)
            )
        return reduce(DataFrame.union, profiles)

    return _union_per_table(tables, profile_table)


def _typed_value_exprs(name: str, dtype: str) -> list[str]:
    """Return id, finite number and text expressions for a column; those not matching its type are null."""
    column = identifier(name)
    id_expr = column if dtype == "bigint" else "bigint(NULL)"
    number_expr = (
        finite_or_null(f"double({column})")
        if dtype in ("int", "double")
        else "double(NULL)"
    )
    text_expr = column if dtype == "string" else "string(NULL)"
    return [id_expr, number_expr, text_expr]


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count each value per batch. Columns are identified by index (`place`), which is more compact than a name."""
    dtypes = dict(df.dtypes)
    stack_args = [
        ", ".join([literal(index), *_typed_value_exprs(name, dtypes[name])])
        for index, name in enumerate(columns)
    ]
    unpivoted = df.selectExpr(
        "ingest_date", f"stack({len(stack_args)}, {', '.join(stack_args)})"
    ).toDF(*_VALUE_KEY)
    return unpivoted.groupBy(*_VALUE_KEY).count()


def _id_counts(df: DataFrame, name: str) -> DataFrame:
    """Compute `_value_counts` for one column, grouping only by ingest date and value to save task memory."""
    counts = df.groupBy("ingest_date", name).count()
    return counts.selectExpr(
        "ingest_date", "0", *_typed_value_exprs(name, dict(df.dtypes)[name]), "count"
    ).toDF(*_VALUE_KEY, "count")


def _profile_value_counts(counts: DataFrame, columns: list[str]) -> DataFrame:
    measure_expr = "coalesce(number, double(length(text)))"
    return (
        counts.selectExpr(
            "*", "id IS NULL AND number IS NULL AND text IS NULL AS missing"
        )
        .groupBy("ingest_date", "place")
        .agg(
            F.expr(f"array({format_literals(columns)})[place] AS column_name"),
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(missing, count, 0)) AS missing_count"),
            F.expr("count_if(NOT missing) AS distinct_count"),
            F.expr(f"min({measure_expr}) AS min_value"),
            F.expr(f"max({measure_expr}) AS max_value"),
        )
        .drop("place")
    )


def count_duplicate_rows(tables: Tables) -> DataFrame:
    """Count each batch's new rows, rows resent from earlier batches, and duplicates within the batch.

    Duplicates are aggregated per day first, so each window partition has at most one row per day.
    """

    def count_occurrences(_: str, df: DataFrame) -> DataFrame:
        data_columns = quote_identifiers(
            name for name in df.columns if name != "ingest_date"
        )
        return (
            df.groupBy(*df.columns)
            .count()
            .selectExpr(
                "ingest_date",
                "count",
                f"row_number() OVER (PARTITION BY {data_columns} ORDER BY ingest_date) = 1 AS is_new",
            )
        )

    return (
        _union_per_table(tables, count_occurrences)
        .groupBy(*BATCH_KEY)
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count_if(is_new) AS new_rows"),
            F.expr("count_if(NOT is_new) AS resent_rows"),
            F.expr("sum(count - 1) AS copies_in_drop"),
        )
    )


def estimate_distinct_ids(tables: Tables) -> DataFrame:
    """Estimate per-batch and cumulative distinct record id counts in one scan, using HyperLogLog."""
    ids = _union_per_table(
        tables,
        lambda name, df: df.selectExpr(
            "ingest_date", f"{RECORD_ID_COLUMNS[name]} AS id"
        ),
    )
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY table_name ORDER BY ingest_date)"
    )
    return (
        ids.groupBy(*BATCH_KEY)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"hll_sketch_agg(id, {_SKETCH_BITS}) AS sketch"),
        )
        .selectExpr(
            *BATCH_KEY,
            "row_count",
            "hll_sketch_estimate(sketch) AS drop_ids",
            f"hll_sketch_estimate({cumulative_sketch}) AS total_ids",
        )
    )


def column_totals(zone: LandingZone, received_columns: DataFrame) -> DataFrame:
    """Return the stored type and control totals of each received `(table_name, ingest_date, column_name)`.

    The total is the sum for numbers, the count of true values for booleans and the total length for strings.
    """
    catalog = ColumnCatalog(zone)

    def measure_expr(column: UndeclaredColumn) -> str:
        value = identifier(column.stored_as)
        return (
            f"double(length({value}))"
            if column.data_type == "string"
            else f"double({value})"
        )

    def unpivot_added_columns(columns: TableColumns) -> DataFrame:
        stack_args = [
            f"{literal(name)}, {measure_expr(column)}"
            for name, column in columns.added.items()
        ]
        return columns.read(zone).selectExpr(
            literal(columns.table),
            "ingest_date",
            f"stack({len(stack_args)}, {', '.join(stack_args)})",
        )

    keys = [*BATCH_KEY, "column_name"]
    empty_df = received_columns.selectExpr(*keys, "0D AS size").where("false")
    totals = (
        reduce(
            DataFrame.union,
            (
                unpivot_added_columns(columns)
                for columns in catalog.load().values()
                if columns.added
            ),
            empty_df,
        )
        .groupBy(*keys)
        .agg(F.expr("count(size) AS value_count"), F.expr("sum(size) AS value_total"))
    )
    return (
        received_columns.join(catalog.entries(), ["table_name", "column_name"])
        .join(totals, keys, "left")
        .selectExpr(
            *keys,
            f"{inferred_type('evidence')} AS data_type",
            "coalesce(value_count, 0) AS value_count",
            "coalesce(value_total, 0) AS value_total",
        )
    )

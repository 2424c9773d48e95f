"""Schemas of the four tables whose columns and types are agreed with upstream producers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from dailylake.functions.sql import identifier, literal

DECLARED_SCHEMAS = {
    "orders": {
        "order_id": "bigint",
        "store_id": "bigint",
        "channel_id": "bigint",
        "delivery_order_id": "bigint",
        "payment_order_id": "bigint",
        "order_status": "string",
        "order_amount": "double",
        "order_delivery_fee": "double",
        "order_delivery_cost": "double",
        "order_moment_created": "string",
        "order_created_day": "int",
        "order_created_month": "int",
        "order_created_year": "int",
        "order_note": "string",
    },
    "deliveries": {
        "delivery_id": "bigint",
        "delivery_order_id": "bigint",
        "driver_id": "bigint",
        "delivery_status": "string",
        "delivery_distance_meters": "double",
    },
    "payments": {
        "payment_id": "bigint",
        "payment_order_id": "bigint",
        "payment_amount": "double",
        "payment_fee": "double",
        "payment_method": "string",
        "payment_status": "string",
    },
    "channels": {
        "channel_id": "bigint",
        "channel_name": "string",
        "channel_type": "string",
    },
}

# Declared columns that a producer may omit; the two reports require all others.
OPTIONAL_COLUMNS = frozenset(
    {
        "order_id",
        "store_id",
        "order_note",
        "delivery_id",
        "driver_id",
        "payment_id",
        "channel_name",
    }
)

RECORD_ID_COLUMNS = {
    "orders": "order_id",
    "deliveries": "delivery_id",
    "payments": "payment_id",
}

_SPARK_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "binary": BinaryType(),
}

# At or above these magnitudes, distinct integers can round to the same floating-point value.
_EXACT_INTEGER_LIMITS = {"float": 2**24, "double": 2**53}


class MissingColumnError(ValueError):
    """Raised when a landed table is missing a column required by the reports."""


def to_struct_type(column_types: dict[str, str]) -> StructType:
    """Build a Spark schema from a mapping of column names to type names."""
    return StructType(
        [
            StructField(name, _SPARK_TYPES[type_name])
            for name, type_name in column_types.items()
        ]
    )


def landed_schema(table: str) -> StructType:
    """Return the declared schema of `table` with `ingest_date` appended."""
    return to_struct_type({**DECLARED_SCHEMAS[table], "ingest_date": "date"})


def required_columns(table: str) -> list[str]:
    """Return the columns a file for `table` must have to be accepted; empty for undeclared tables."""
    return [
        name for name in DECLARED_SCHEMAS.get(table, ()) if name not in OPTIONAL_COLUMNS
    ]


def check_required_columns(
    df: DataFrame, table: str, columns: Iterable[str], location: str
) -> None:
    """Raise `MissingColumnError` if `df`, stored at `location`, is missing any of `columns`."""
    if missing := sorted(set(columns) - set(df.columns)):
        raise MissingColumnError(
            f"table {table} lacks {', '.join(missing)} in {location}"
        )


def build_cast_exprs(
    name: str, source_type: str | None, target_type: str
) -> tuple[str, str]:
    """Return a SQL expression casting a column to `target_type` and a predicate detecting a lossy cast.

    Missing columns become null, as does NaN, which legacy landing zones use for missing numbers.
    """
    source_expr = identifier(name) if source_type else "NULL"
    if source_type in _EXACT_INTEGER_LIMITS:
        source_expr = f"nanvl({source_expr}, NULL)"
    cast_expr = f"try_cast({source_expr} AS {target_type})"
    if source_type in (None, target_type):
        return cast_expr, "false"
    is_lossy = f"{cast_expr} IS NULL"
    if target_type in ("int", "bigint") and source_type != "string":
        is_lossy += f" OR try_cast({cast_expr} AS {source_type}) <> {source_expr}"
        is_lossy += (
            f" OR abs({source_expr}) >= {_EXACT_INTEGER_LIMITS[source_type]}D"
            if source_type in _EXACT_INTEGER_LIMITS
            else ""
        )
    return cast_expr, f"{source_expr} IS NOT NULL AND ({is_lossy})"


def conform_to_schema(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Select the `target_types` columns by name and cast them with `build_cast_exprs`. Lossy casts raise an error."""
    source_types, select_exprs = dict(df.dtypes), []
    for name, target_type in target_types.items():
        cast_expr, is_lossy = build_cast_exprs(
            name, source_types.get(name), target_type
        )
        error_expr = (
            f"raise_error({literal(f'{name} holds a value that is no {target_type}')})"
        )
        select_exprs.append(
            f"if({is_lossy}, {error_expr}, {cast_expr}) AS {identifier(name)}"
        )
    return df.selectExpr(*select_exprs)

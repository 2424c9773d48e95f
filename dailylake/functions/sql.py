"""Quoting helpers for identifiers and literals in Spark SQL expressions."""

from collections.abc import Iterable
from datetime import date


def identifier(name: str) -> str:
    """Quote a column name so it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(identifier, names))


def literal(value: str | int | date) -> str:
    """Format a string, integer or date as a SQL literal."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def format_literals(values: Iterable[str | int | date]) -> str:
    """Return a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def is_in(expression: str, values: Iterable[str | int | date]) -> str:
    """Build an IN predicate that Spark can push down to a scan, or `false` if `values` is empty."""
    literals = format_literals(values)
    return f"{expression} IN ({literals})" if literals else "false"

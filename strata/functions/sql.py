"""Render identifiers and Python values as Spark SQL."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, names))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quote(name)} {data_type}" for name, data_type in columns.items()
    )


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def literal(value: object) -> str:
    """Render a string, number, boolean, date, datetime or None as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{to_utc(value).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Escape braces too, to prevent Spark's ${name} variable substitution.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    if isinstance(value, float):
        return f"CAST('{value}' AS double)"
    return str(value)


def array_literal(values: Iterable[object]) -> str:
    """Render Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def map_literal(entries: Mapping[object, object]) -> str:
    """Render a Python mapping as a SQL map literal."""
    return (
        f"map_from_arrays({array_literal(entries)}, {array_literal(entries.values())})"
    )


def is_in(column: str, values: Iterable[object]) -> str:
    """Build an IN predicate; null for a null column, but always false if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"

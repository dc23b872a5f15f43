"""Helpers for composing DuckDB SQL queries. Timestamps in the queries are naive UTC."""

import re

AS_OF = "2018-09-01"
CUTOFF = "2018-08-01"
FIRST_CUTOFF = "2018-06-01"

# Source database tables configured for extraction.
CONFIGURED = (
    "customers",
    "sellers",
    "products",
    "orders",
    "order_items",
    "payments",
    "reviews",
)


def with_ctes(query: str, /, **ctes: str) -> str:
    """Prefix ``query`` with a WITH clause that defines one CTE per keyword argument."""
    definitions = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\n{query}"


def union(queries: list[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _filter_loads(query: str, condition: str) -> str:
    return re.sub(
        r"FROM (raw_\w+)", rf"FROM (SELECT * FROM \1 WHERE {condition})", query
    )


def before(query: str, day: str | None = CUTOFF) -> str:
    """Restrict ``query`` to raw rows loaded before ``day``. ``None`` disables the filter."""
    return (
        _filter_loads(query, f"loaded_at < TIMESTAMPTZ '{day} 00:00:00+00'")
        if day
        else query
    )


def since(query: str, day: str | None = CUTOFF) -> str:
    """Restrict ``query`` to raw rows loaded on or after ``day``. ``None`` disables the filter."""
    return (
        _filter_loads(query, f"loaded_at >= TIMESTAMPTZ '{day} 00:00:00+00'")
        if day
        else query
    )


def null_safe_equals(columns: str, left: str = "a", right: str = "b") -> str:
    """Build a null-safe equality condition on the comma-separated ``columns``."""
    conditions = (
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )
    return " AND ".join(conditions)

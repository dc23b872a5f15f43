"""Schema validation, enforcement and comparison."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from strata.functions.sql import literal, quote
from strata.operators.frames import with_columns


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


class ColumnChange(NamedTuple):
    """A column that was ADDED, REMOVED or RETYPED."""

    column_name: str
    change_type: str
    old_type: str | None
    new_type: str | None


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any of ``columns`` that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)}")


def enforce_types(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared types, replacing values that can't be cast with null.

    Columns not in ``schema`` are left unchanged.
    """
    return with_columns(df, **_cast_expressions(df, schema))


def needs_casts(df: DataFrame, schema: Mapping[str, str]) -> bool:
    """Return whether any column's type differs from its declared type."""
    return bool(_cast_expressions(df, schema))


def find_cast_failures(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Return one row per value that ``enforce_types`` would set to null or alter.

    Each row has the column name, declared type, original value as a string and source row as JSON.
    """

    def failure_expr(name: str, cast: str) -> str:
        value, dtype = quote(name), schema[name]
        is_exact_numeric = dtype.startswith(
            ("tinyint", "smallint", "int", "bigint", "decimal")
        )
        is_lossy = (
            f"try_cast({value} AS decimal(38,18)) != {cast}"
            if is_exact_numeric
            else "false"
        )
        return f"""if({value} IS NOT NULL AND ({cast} IS NULL OR {is_lossy}), named_struct(
            'column_name', {literal(name)}, 'declared_type', {literal(dtype)},
            'original_value', string({value}), 'source_row', to_json(struct(*))), NULL)"""

    failures = ", ".join(
        failure_expr(c, cast) for c, cast in _cast_expressions(df, schema).items()
    )
    fields = "column_name string, declared_type string, original_value string, source_row string"
    failure_array = f"CAST(array({failures}) AS array<struct<{fields}>>)"
    return df.selectExpr(f"inline(array_compact({failure_array}))")


def _cast_expressions(df: DataFrame, schema: Mapping[str, str]) -> dict[str, str]:
    mismatched = (name for name, dtype in df.dtypes if schema.get(name, dtype) != dtype)
    return {name: f"try_cast({quote(name)} AS {schema[name]})" for name in mismatched}


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast and reorder columns to match ``schema``.

    Missing columns are filled with nulls, and extra columns are kept at the end.
    """
    if df.dtypes == list(schema.items()):
        return df
    missing = {
        c: f"CAST(NULL AS {dtype})"
        for c, dtype in schema.items()
        if c not in df.columns
    }
    conformed = with_columns(enforce_types(df, schema), **missing)
    return conformed.selectExpr(*map(quote, dict.fromkeys([*schema, *df.columns])))


def union_with_schema_evolution(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union two DataFrames by name, filling missing columns with nulls.

    A column that is a string on either side is cast to string on both. Otherwise Spark would
    implicitly parse the strings, which could fail.
    """
    types = {
        name: dtype for name, dtype in [*old.dtypes, *new.dtypes] if dtype == "string"
    }
    return enforce_types(old, types).unionByName(
        enforce_types(new, types), allowMissingColumns=True
    )


def column_changes(
    old: Mapping[str, str], new: Mapping[str, str]
) -> list[ColumnChange]:
    """Return the column changes between two schemas, given as mappings of name to type."""
    changes = []
    for name in dict.fromkeys([*old, *new]):
        if old.get(name) != new.get(name):
            change = (
                "ADDED"
                if name not in old
                else "REMOVED" if name not in new else "RETYPED"
            )
            changes.append(ColumnChange(name, change, old.get(name), new.get(name)))
    return changes


def explode_column_changes(df: DataFrame, old: str, new: str) -> DataFrame:
    """Compare the schemas held in two map columns and return one row per column change.

    This is the DataFrame equivalent of ``column_changes``. A column's type may be null, so the
    comparison is null-safe.
    """
    other_columns = (quote(name) for name in df.columns if name not in (old, new))
    old_schema = f"coalesce({quote(old)}, map())"
    diff_expr = f"""map_zip_with(
        {old_schema}, {quote(new)},
        (name, old_type, new_type) -> named_struct(
            'column_name', name,
            'change_type', CASE
                WHEN NOT map_contains_key({old_schema}, name) THEN 'ADDED'
                WHEN NOT map_contains_key({quote(new)}, name) THEN 'REMOVED'
                WHEN NOT old_type <=> new_type THEN 'RETYPED' END,
            'old_type', old_type,
            'new_type', new_type))"""
    exploded = df.selectExpr(*other_columns, f"inline(map_values({diff_expr}))")
    return exploded.filter("change_type IS NOT NULL")

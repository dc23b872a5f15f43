"""Declarative data-quality checks.

Every check yields one row with ``rule``, ``subject``, ``severity``, ``expectation``, ``actual``
and ``status``. All rules for a table are evaluated in a single pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from strata.functions.sql import literal, is_in, quote
from strata.operators.frames import aggregate, with_columns, union_all

CRITICAL, ERROR, WARNING = SEVERITIES = ("CRITICAL", "ERROR", "WARNING")


class DuplicateKeyError(ValueError):
    """Raised when a table that must have one row per key contains duplicate keys."""


@dataclass(frozen=True)
class Rule:
    """A data-quality rule, defined by a count and a pass condition on that ``actual`` count.

    Counts the rows matching the ``offends`` predicate or, if ``key`` is set, the duplicate keys.
    Comparisons with null never match, so nulls only violate rules that require a value.
    """

    kind: str
    subject: str
    severity: str
    expectation: str
    offends: str = "true"
    key: tuple[str, ...] = ()
    passes: str = "actual = 0"
    judges_rows: bool = True

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(f"Unknown severity {self.severity!r} for {self.label}")

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.subject}"


@dataclass(frozen=True)
class RuleCondition:
    """A filter that limits a rule to rows where ``column`` is one of ``values``."""

    column: str
    values: tuple[str, ...]

    @property
    def holds(self) -> str:
        return is_in(quote(self.column), self.values)

    def __str__(self) -> str:
        return f"when {self.column} is {' or '.join(self.values)}"


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values must exist in the column of the same name in ``parent``."""

    column: str
    parent_name: str
    parent: DataFrame
    severity: str = CRITICAL


def unique(key: Sequence[str], severity: str = CRITICAL) -> Rule:
    """Require ``key`` to be unique, treating nulls as equal."""
    expectation = f"one row per {', '.join(key)}"
    return Rule(
        "unique", "key", severity, expectation, key=tuple(key), judges_rows=False
    )


def non_empty(severity: str = CRITICAL) -> Rule:
    """Require the table to have at least one row."""
    return Rule(
        "non_empty",
        "rows",
        severity,
        "some rows",
        passes="actual > 0",
        judges_rows=False,
    )


def row_count(expected: int, severity: str = CRITICAL) -> Rule:
    """Require the table to have exactly ``expected`` rows."""
    passes = f"actual = {expected}"
    return Rule(
        "row_count",
        "rows",
        severity,
        f"{expected} rows",
        passes=passes,
        judges_rows=False,
    )


def not_null(column: str, severity: str = CRITICAL) -> Rule:
    """Require the column to be non-null. Empty strings pass."""
    return Rule("not_null", column, severity, "not null", f"{quote(column)} IS NULL")


def has_length(column: str, length: int, severity: str = ERROR) -> Rule:
    """Require values to have exactly ``length`` characters."""
    violation = f"length({quote(column)}) != {length}"
    return Rule("length", column, severity, f"{length} characters", violation)


def allowed_values(
    column: str, values: Sequence[object], severity: str = ERROR
) -> Rule:
    """Require the column to exactly match one of ``values``."""
    expectation = f"one of {', '.join(map(str, values))}"
    return Rule(
        "allowed", column, severity, expectation, f"NOT {is_in(quote(column), values)}"
    )


def in_range(
    column: str,
    minimum: float | None = None,
    maximum: float | None = None,
    severity: str = ERROR,
) -> Rule:
    """Require values to be within the inclusive bounds. NaN exceeds any maximum."""
    bounds = [("<", "at least", minimum), (">", "at most", maximum)]
    bounds = [bound for bound in bounds if bound[2] is not None]
    violation = " OR ".join(
        f"{quote(column)} {op} {literal(value)}" for op, _, value in bounds
    )
    expectation = " and ".join(f"{label} {value}" for _, label, value in bounds)
    return Rule(
        "range", column, severity, expectation or "any value", violation or "false"
    )


def greater_than(column: str, threshold: float, severity: str = ERROR) -> Rule:
    """Require values to be strictly greater than ``threshold``."""
    violation = f"{quote(column)} <= {literal(threshold)}"
    return Rule("greater_than", column, severity, f"above {threshold}", violation)


def required(column: str, when: RuleCondition, severity: str = WARNING) -> Rule:
    """Require the column to be non-null in rows matching ``when``."""
    violation = f"{when.holds} AND {quote(column)} IS NULL"
    return Rule("required", column, severity, f"not null {when}", violation)


def time_order(
    column: str,
    not_before: str,
    when: RuleCondition | None = None,
    severity: str = WARNING,
) -> Rule:
    """Require the timestamp in ``column`` to be no earlier than the one in ``not_before``."""
    violation = f"{quote(column)} < {quote(not_before)}"
    expectation = f"not before {not_before}"
    if when:
        violation = f"{when.holds} AND {violation}"
        expectation = f"{expectation} {when}"
    return Rule("time_order", column, severity, expectation, violation)


def _result_struct(rule: str, subject: str, severity: str, **fields: str) -> str:
    """Build a SQL struct of a check's metadata followed by the expressions in ``fields``."""
    metadata = {
        "rule": literal(rule),
        "subject": literal(subject),
        "severity": literal(severity),
    }
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in (metadata | fields).items())})"


def _status(pass_condition: str) -> str:
    return f"if({pass_condition}, 'PASS', 'FAIL')"


def validate(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Return one result per rule, including ``rows_checked``, optionally grouped by ``by``."""
    keys = {rule.key for rule in rules if rule.key}
    if len(keys) > 1:
        raise ValueError("One pass can check only one unique key")
    counters = {f"_count_{index}": rule for index, rule in enumerate(rules)}
    counts = {
        name: f"count_if({r.offends})" for name, r in counters.items() if not r.key
    }
    counts["rows_checked"] = "count(*)"
    if keys:
        df = aggregate(df, [*by, *keys.pop()], **counts)
        counts = {name: f"coalesce(sum({name}), 0)" for name in counts}
        counts |= {
            name: "count_if(rows_checked > 1)" for name, r in counters.items() if r.key
        }
    results = (
        _result_struct(
            rule.kind,
            rule.subject,
            rule.severity,
            expectation=literal(rule.expectation),
            actual=count_column,
            status=_status(rule.passes.replace("actual", count_column)),
        )
        for count_column, rule in counters.items()
    )
    totals = aggregate(df, by, **counts)
    return totals.selectExpr(
        *by, f"inline(array({', '.join(results)}))", "rows_checked"
    )


def find_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that violate a row-level rule, with the failed rules and highest severity."""
    rules = sorted(
        (rule for rule in rules if rule.judges_rows), key=lambda rule: rule.label
    )
    if not rules:
        return with_columns(
            df.limit(0), failed_rules="''", failed_count="0", worst_severity="''"
        )
    labels = ", ".join(
        f"if({rule.offends}, {literal(rule.label)}, NULL)" for rule in rules
    )
    by_severity = sorted(rules, key=lambda rule: SEVERITIES.index(rule.severity))
    severity_cases = " ".join(
        f"WHEN {r.offends} THEN {literal(r.severity)}" for r in by_severity
    )
    return with_columns(
        df.filter(" OR ".join(f"({rule.offends})" for rule in rules)),
        failed_rules=f"concat_ws(',', {labels})",
        failed_count=" + ".join(f"if({rule.offends}, 1, 0)" for rule in rules),
        worst_severity=f"CASE {severity_cases} END",
    )


def unknown_ids(child: DataFrame, fks: Sequence[ForeignKey]) -> DataFrame:
    """Return each ``id`` in ``child`` that is null or missing from its parent table.

    ``link`` is the index into ``fks`` and ``uses`` is the number of referencing rows. All foreign
    keys share one scan and one shuffle, and map-side aggregation collapses hot keys beforehand.
    """
    casts = [f"CAST({quote(fk.column)} AS string)" for fk in fks]
    refs = child.selectExpr(
        f"posexplode(array({', '.join(casts)})) AS (link, id)", "1 AS uses"
    )
    parent_ids = (
        fk.parent.selectExpr(f"{index} AS link", f"{casts[index]} AS id", "0 AS uses")
        for index, fk in enumerate(fks)
    )
    ids = aggregate(
        union_all([refs, *parent_ids]),
        ["link", "id"],
        uses="sum(uses)",
        known="bool_or(uses = 0)",
    )
    return ids.filter("uses > 0 AND (id IS NULL OR NOT known)").drop("known")


def check_foreign_keys(child: DataFrame, fks: Sequence[ForeignKey]) -> DataFrame:
    """For each foreign key, count ``child`` rows whose id is null or missing from the parent."""
    orphan_counts = aggregate(
        unknown_ids(child, fks),
        **{
            f"_count_{i}": f"coalesce(sum(if(link = {i}, uses, 0)), 0)"
            for i in range(len(fks))
        },
    )
    results = (
        _result_struct(
            "reference",
            fk.column,
            fk.severity,
            expectation=literal(f"known in {fk.parent_name}"),
            actual=count_column,
            status=_status(f"{count_column} = 0"),
        )
        for count_column, fk in zip(orphan_counts.columns, fks)
    )
    return orphan_counts.selectExpr(f"inline(array({', '.join(results)}))")


def reconcile(
    summary: DataFrame,
    detail: DataFrame,
    totals: Mapping[str, str],
    severity: str = CRITICAL,
) -> DataFrame:
    """Reconcile summary column sums with aggregates over the detail rows, to two decimal places.

    ``totals`` maps each summary column to its detail aggregate, which is reported as ``expected``.
    """

    def compute_totals(
        df: DataFrame, alias: str, aggregates: Sequence[str]
    ) -> DataFrame:
        amounts = ", ".join(
            f"CAST(coalesce({sql}, 0) AS decimal(38,2))" for sql in aggregates
        )
        return aggregate(df, **{alias: f"array({amounts})"})

    sums = compute_totals(
        summary, "actual", [f"sum({quote(c)})" for c in totals]
    ).unionByName(
        compute_totals(detail, "expected", list(totals.values())),
        allowMissingColumns=True,
    )
    results = (
        _result_struct(
            "reconcile",
            column,
            severity,
            expectation=f"concat('equals ', CAST(expected[{index}] AS string))",
            expected=f"expected[{index}]",
            actual=f"actual[{index}]",
            status=_status(f"actual[{index}] = expected[{index}]"),
        )
        for index, column in enumerate(totals)
    )
    combined = aggregate(sums, actual="max(actual)", expected="max(expected)")
    return combined.selectExpr(f"inline(array({', '.join(results)}))")


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``DuplicateKeyError`` if ``df`` contains duplicate keys.

    Distinct hashes imply distinct keys, so full keys are shuffled only if a hash is duplicated.
    """
    hashes = df.selectExpr(f"xxhash64({', '.join(map(quote, keys))}) AS hash")
    if (
        not aggregate(hashes, ["hash"], row_count="count(*)")
        .filter("row_count > 1")
        .count()
    ):
        return
    duplicate_count = (
        aggregate(df, keys, row_count="count(*)").filter("row_count > 1").count()
    )
    if duplicate_count:
        raise DuplicateKeyError(
            f"{table_name} repeats {duplicate_count} keys of {', '.join(keys)}"
        )

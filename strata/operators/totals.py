"""Row counts and control totals for quickly reconciling two copies of a table."""

from collections.abc import Iterable
from decimal import Decimal, localcontext
from typing import NamedTuple


class ControlTotals(NamedTuple):
    """A table's row count and control column sum (None if there are no values to sum)."""

    rows: int = 0
    control_total: Decimal | None = None


def control_total_aggregates(column: str | None) -> dict[str, str]:
    """Return aggregate expressions for the row count and the sum of an optional control column."""
    return {
        "rows": "count(*)",
        "control_total": f"sum(CAST({column or 'NULL'} AS decimal(38,2)))",
    }


def sum_totals(parts: Iterable[ControlTotals]) -> ControlTotals:
    """Combine partial row counts and control totals into overall totals."""
    parts = list(parts)
    amounts = [part.control_total for part in parts if part.control_total is not None]
    with localcontext(prec=38):
        return ControlTotals(
            sum(part.rows for part in parts), sum(amounts) if amounts else None
        )

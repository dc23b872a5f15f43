"""DuckDB SQL for the warehouse loads and the scheduled run, derived by comparing full builds."""

from strata.queries import gold_sql as gold
from strata.queries import silver_sql as silver
from strata.queries.common_sql import (
    CUTOFF,
    FIRST_CUTOFF,
    before,
    null_safe_equals,
    since,
    union,
    with_ctes,
)
from strata.queries.quality_sql import VALIDATE_GOLD, VALIDATE_SILVER


def _load_metrics_sql(table_name: str, query: str, metrics: str) -> str:
    """Build SQL that computes ``metrics`` for both loads of a table.

    In ``metrics``, ``b`` is the table before a load and ``a`` is the table after it.
    """
    snapshots = {
        1: (f"FROM ({query}) LIMIT 0", before(query)),
        2: (before(query), query),
    }
    return union(
        [
            with_ctes(
                f"SELECT {run_no} AS run_no, '{table_name}' AS table_name, {metrics}",
                b=old,
                a=new,
            )
            for run_no, (old, new) in snapshots.items()
        ]
    )


WAREHOUSE_LOAD_SILVER = union(
    [
        _load_metrics_sql(
            name,
            table.current,
            f"""(SELECT count(*) FROM a ANTI JOIN b ON {null_safe_equals(table.key)}) AS inserted,
            (SELECT count(*) FROM (FROM b EXCEPT FROM a)) AS updated,
            (SELECT count(*) FROM (FROM b INTERSECT FROM a)) AS unchanged,
            (SELECT count(*) FROM a) AS warehouse_rows""",
        )
        for name, table in silver.TABLES.items()
    ]
)

WAREHOUSE_LOAD_GOLD = union(
    [
        _load_metrics_sql(
            name,
            table.rows,
            f"""(SELECT count(*) FROM a ANTI JOIN b ON {null_safe_equals(table.key)}) AS inserted,
            (SELECT count(*) FROM b ANTI JOIN a ON {null_safe_equals(table.key)}) AS deleted,
            (SELECT count(*) FROM a) AS warehouse_rows,
            (SELECT sum({table.control}) FROM a)::DECIMAL(38, 2) AS control_total""",
        )
        for name, table in gold.TABLES.items()
    ]
)


def _total_rows_sql(queries: list[str]) -> str:
    return " + ".join(f"(SELECT count(*) FROM ({query}))" for query in queries)


def _run_stages_sql(run_no: int, start: str | None, end: str | None) -> str:
    raw_queries = sorted({f"FROM {table.raw}" for table in silver.TABLES.values()})
    counts_sql = f"""SELECT {since(_total_rows_sql(raw_queries), start)} AS landed,
        {_total_rows_sql([table.current for table in silver.TABLES.values()])} AS silver_rows,
        (SELECT count(*) FROM ({VALIDATE_SILVER}) WHERE blocking) AS silver_blocks,
        {_total_rows_sql([gold.FACT_SALES])} AS sales_rows,
        (SELECT count(*) FROM ({VALIDATE_GOLD}) WHERE blocking) AS gold_blocks"""
    return with_ctes(
        f"""SELECT {run_no} AS run_no, stage_no, stage,
            CASE WHEN stage_no > failed_no THEN 'SKIPPED' WHEN stage_no = failed_no THEN 'FAILED'
                ELSE 'OK' END AS status,
            if(stage_no > failed_no, NULL, counted) AS amount
        FROM stages""",
        amounts=before(counts_sql, end),
        stages="""SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS stage_no,
                unnest(['ingest', 'bronze_to_silver', 'validate_silver', 'warehouse_load_silver',
                    'silver_to_gold', 'validate_gold', 'warehouse_load_gold']) AS stage,
                unnest([landed, silver_rows, silver_blocks, silver_rows, sales_rows, gold_blocks,
                    sales_rows]) AS counted,
                CASE WHEN silver_blocks > 0 THEN 3 WHEN gold_blocks > 0 THEN 6 END AS failed_no
            FROM amounts""",
    )


SCHEDULED_RUN = union(
    [
        _run_stages_sql(1, None, FIRST_CUTOFF),
        _run_stages_sql(2, FIRST_CUTOFF, CUTOFF),
        _run_stages_sql(3, CUTOFF, None),
    ]
)

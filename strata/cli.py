"""Command-line interface with one subcommand per job and one for the full pipeline."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import validate
from strata.jobs.accounts import TableChange, compute_merge_stats
from strata.jobs.discover import discover_folder
from strata.jobs.gold import silver_to_gold
from strata.jobs.ingest import SOURCES, ingest
from strata.jobs.partners import process_partners
from strata.jobs.reports import REPORTS, write_report
from strata.jobs.run import Run
from strata.jobs.scheduled import run_all
from strata.jobs.silver import bronze_to_silver, purge_rows
from strata.jobs.upkeep import (
    get_stored_tables,
    get_table_statuses,
    find_unused_folders,
)
from strata.jobs.validate import GateError
from strata.jobs.warehouse import load_gold, load_silver
from strata.lake import Lake
from strata.plans import gold, silver, silver_rules
from strata.plans.gold_checks import load_gold_rules
from strata.session import session_builder
from strata.settings import Settings, SettingsError, load_settings
from strata.sources.database import load_source_tables
from strata.streaming import counts, tables
from strata.streaming.bronze import TriggerConfig

logger = logging.getLogger(__name__)

# Distinct from a crash (exit code 1), because retrying won't fix a failed quality gate.
EXIT_VALIDATION_FAILED = 3

STREAMS = {
    "orders": tables.start_orders_stream,
    "deliveries": tables.start_deliveries_stream,
    "sales": tables.start_sales_stream,
    "scan-counts": counts.start_scan_counts_stream,
    "payment-checks": partial(
        counts.start_quality_checks_stream, table=silver.PAYMENTS
    ),
}


@dataclass(frozen=True)
class CommandContext:
    """The lake, settings, run and parsed arguments passed to a command handler."""

    lake: Lake
    settings: Settings
    run: Run
    options: argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("strata").setLevel(logging.INFO)
    try:
        settings = load_settings(args.config, lake=args.lake)
        spark = spark or session_builder(f"strata {args.command}").getOrCreate()
        lake = Lake(
            spark,
            settings.lake,
            settings.buckets,
            settings.database,
            settings.bronze_folders,
        )
        args.action(CommandContext(lake, settings, Run.start(args.run_id), args))
    except SettingsError as error:
        parser.error(str(error))
    except GateError as error:
        logger.error("%s", error)
        return EXIT_VALIDATION_FAILED
    return 0


def _run(call: CommandContext) -> None:
    """Run all stages, from the sources to the warehouse."""
    rules = load_gold_rules(call.settings.gold_checks)
    ingest_fn = partial(ingest, call.lake, call.settings)
    stages = run_all(call.lake, ingest_fn, call.run, call.options.as_of, rules)
    _print_records(stages)
    for stage in stages:
        if stage.status == "FAILED":
            raise GateError(f"{stage.stage} found {stage.amount} blocking failures")


def _ingest(call: CommandContext) -> None:
    """Ingest new data from the configured sources into Bronze."""
    rows_landed = ingest(call.lake, call.settings, call.run, call.options.source)
    print(f"{rows_landed} rows landed")


def _silver(call: CommandContext) -> None:
    """Merge new Bronze loads into Silver."""
    selected = [
        table for table in silver.TABLES if table.name in call.options.table
    ] or silver.TABLES
    _print_records(bronze_to_silver(call.lake, call.run, selected))


def _validate_silver(call: CommandContext) -> None:
    """Validate Silver, write the report and fail on critical findings."""
    _enforce(validate.validate_silver(call.lake, call.run))


def _load_silver(call: CommandContext) -> None:
    """Merge the Silver tables into the warehouse."""
    _print_merge_stats(load_silver(call.lake))


def _gold(call: CommandContext) -> None:
    """Build or update the star schema and publish its change feeds."""
    selected = gold.with_sources(map(gold.get_table, call.options.table)) or gold.TABLES
    silver_to_gold(call.lake, call.run, call.options.as_of, selected, call.options.full)
    print(call.run.id)


def _validate_gold(call: CommandContext) -> None:
    """Validate Gold, write the report and fail on findings above warning severity."""
    rules = load_gold_rules(call.settings.gold_checks)
    _enforce(validate.validate_gold(call.lake, call.run, rules))


def _load_gold(call: CommandContext) -> None:
    """Apply change feeds to the warehouse, up to and including the given Gold run."""
    _print_merge_stats(load_gold(call.lake, call.options.gold_run_id))


def _partners(call: CommandContext) -> None:
    """Report on, ingest and standardize new data from partner databases."""
    config = load_source_tables(call.settings.source_tables)
    print(f"{process_partners(call.lake, call.run, config)} rows taken")


def _quarantine(call: CommandContext) -> None:
    """Copy the rows of a Silver table that fail validation to quarantine."""
    table = silver.table_named(call.options.table)
    invalid_df = validate.quarantine(call.lake, table, call.lake.read(table), call.run)
    _preview(invalid_df.select(*table.keys, "worst_severity", "failed_rules"))


def _purge(call: CommandContext) -> None:
    """Delete unrepairable rows from a Silver table, keeping a backup."""
    table = silver.table_named(call.options.table)
    print(f"{purge_rows(call.lake, table, call.options.where, call.run)} rows purged")


def _report(call: CommandContext) -> None:
    """Generate a report from the published tables and write it to the lake."""
    _preview(write_report(call.lake, call.options.name, call.run, call.options.as_of))


def _discover(call: CommandContext) -> None:
    """Infer tables from the CSV and JSON files in a folder and register them."""
    columns_df = discover_folder(call.lake, call.options.folder, call.run)
    _preview(columns_df.orderBy("table_name", "column_no"))


def _stream(call: CommandContext) -> None:
    """Run a streaming query over Bronze."""
    args = call.options
    trigger = TriggerConfig(args.interval, args.files_per_batch, args.forget_after_days)
    STREAMS[args.name](call.lake, pace=trigger).awaitTermination()


def _status(call: CommandContext) -> None:
    """Show each table's version, whether it is stale, and the status of the last run."""
    _print_records(list(get_table_statuses(call.lake)))
    if last_run := call.lake.runs.last().note:
        statuses = ", ".join(
            f"{stage['stage']} {stage['status']}" for stage in last_run["stages"]
        )
        print(f"Last run {last_run['run_id']}: {statuses}")


def _list_folders(call: CommandContext) -> None:
    """List a table's current partition folders, for use with any Parquet reader."""
    table = get_stored_tables(call.lake).get(call.options.table)
    if table is None:
        raise SettingsError(f"The lake has no table {call.options.table}")
    for partition in sorted(table.partitions):
        print(table.location(partition))


def _list_unused_folders(call: CommandContext) -> None:
    """List the folders that no future run needs, without deleting them."""
    for folder in find_unused_folders(call.lake):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "strata", description="Keep a marketplace lakehouse current."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[CommandContext], None], with_as_of: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(action=handler)
        command.add_argument("--config", help="the TOML file with the lake's settings")
        command.add_argument(
            "--lake", help="the lake's folder, in place of the configured one"
        )
        command.add_argument("--run-id", help="the id to stamp on what is written")
        if with_as_of:
            help_text = "the moment that results describe; by default now"
            command.add_argument("--as-of", type=datetime.fromisoformat, help=help_text)
        return command

    def add_filter_option(
        command: argparse.ArgumentParser, option: str, names: list[str]
    ) -> None:
        help_text = "only this one; can be repeated"
        command.add_argument(
            option, action="append", default=[], choices=names, help=help_text
        )

    silver_names = [table.name for table in silver.TABLES]
    add_command("run", _run, with_as_of=True)
    add_filter_option(add_command("ingest", _ingest), "--source", list(SOURCES))
    add_filter_option(add_command("silver", _silver), "--table", silver_names)
    add_command("validate-silver", _validate_silver)
    add_command("load-silver", _load_silver)
    gold_parser = add_command("gold", _gold, with_as_of=True)
    gold_parser.add_argument(
        "--full", action="store_true", help="rebuild instead of updating"
    )
    add_filter_option(gold_parser, "--table", [table.name for table in gold.TABLES])
    add_command("validate-gold", _validate_gold)
    add_command("load-gold", _load_gold).add_argument(
        "gold_run_id", help="as printed by the gold command"
    )
    add_command("partners", _partners)
    tables_with_rules = [table.name for table in silver_rules.RULES]
    add_command("quarantine", _quarantine).add_argument(
        "table", choices=tables_with_rules
    )
    purge_parser = add_command("purge", _purge)
    purge_parser.add_argument("table", choices=silver_names)
    purge_parser.add_argument(
        "--where", required=True, help="a SQL condition: 'inventory_id IS NULL'"
    )
    add_command("report", _report, with_as_of=True).add_argument(
        "name", choices=list(REPORTS)
    )
    add_command("discover", _discover).add_argument("folder")
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=list(STREAMS))
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="divide a backlog into batches"
    )
    stream_parser.add_argument(
        "--forget-after-days", type=int, help="ignore files older than that"
    )
    add_command("status", _status)
    add_command("folders", _list_folders).add_argument(
        "table", help="such as gold/fact_sales"
    )
    add_command("unused", _list_unused_folders)
    return parser


def _enforce(report: validate.Report) -> None:
    _print_records(report.failed)
    report.enforce()


def _print_merge_stats(changes: Sequence[TableChange]) -> None:
    _print_records(compute_merge_stats(changes))


def _print_records(records: Sequence[tuple]) -> None:
    """Print named tuples of the same type as aligned columns."""
    if records:
        lines = [
            records[0]._fields,
            *([_format_value(value) for value in row] for row in records),
        ]
        widths = [max(map(len, column)) for column in zip(*lines)]
        for line in lines:
            print("  ".join(map(str.ljust, line, widths)).rstrip())


def _format_value(value: object) -> str:
    if value is None:
        return "-"
    return f"{value:.1f}" if isinstance(value, float) else str(value)


def _preview(df: DataFrame) -> None:
    df.show(truncate=60)

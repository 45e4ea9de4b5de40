"""Command-line interface. Paths and credentials are passed as options; the password is read from the environment."""

import argparse
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightledger.analytics.quality import landing_inventory
from nightledger.plans import catch_up, nightly
from nightledger.plans.setup import create_warehouse
from nightledger.runtime import build_session, clear_scratch
from nightledger.sources.bank import BankSource, JdbcBankSource, ParquetBankSource
from nightledger.sources.landing import LandingZone
from nightledger.sources.warehouse import Warehouse
from nightledger.streaming import ingest


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, or create a session and clean up its scratch files afterwards."""
    options = build_parser().parse_args(argv)
    if active_session := SparkSession.getActiveSession():
        print(options.run(active_session, options))
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightledger").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            print(options.run(spark, options))
        finally:
            clear_scratch(spark)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with its subcommands and their shared option groups."""
    warehouse_parser, landing_parser, bank_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    warehouse_parser.add_argument(
        "--export",
        help="the folder whose subfolder 'report' is the export (default: the warehouse)",
    )
    warehouse_parser.add_argument(
        "--free-storage",
        action="store_true",
        help="delete what this run writes once it is superseded",
    )
    landing_parser.add_argument(
        "--landing", required=True, help="the folder in which the nightly files land"
    )
    landing_parser.add_argument(
        "--archive",
        help="where consumed files go (default: 'archive' in the landing folder)",
    )
    landing_parser.add_argument(
        "--workbooks", action="store_true", help="terminals and blacklist land as .xlsx"
    )
    source_group = bank_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--bank-folder", help="a folder with the bank's tables as Parquet"
    )
    source_group.add_argument("--jdbc-url", help="the bank's database")
    bank_parser.add_argument(
        "--jdbc-schema", default="bank", help="the schema of its tables (default: bank)"
    )
    bank_parser.add_argument("--jdbc-user")
    bank_parser.add_argument(
        "--jdbc-password-env",
        metavar="NAME",
        help="the environment variable with the password",
    )
    bank_parser.add_argument(
        "--jdbc-key-hash",
        metavar="SQL",
        help="a hash of {key}, to read over several connections",
    )
    bank_parser.add_argument(
        "--jdbc-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    parser = argparse.ArgumentParser(
        "nightledger", description="Load a bank's warehouse and report card fraud."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler, parent_parsers in (
        ("init", _run_init, [warehouse_parser]),
        ("inventory", _run_inventory, [landing_parser]),
        ("nightly", _run_nightly, [warehouse_parser, landing_parser, bank_parser]),
        ("backlog", _run_backlog, [warehouse_parser, landing_parser, bank_parser]),
        ("catch-up", _run_catch_up, [warehouse_parser, landing_parser, bank_parser]),
        ("stream", _stream, [warehouse_parser, landing_parser]),
        ("superseded", _run_superseded, [warehouse_parser]),
    ):
        subparsers.add_parser(
            name, parents=parent_parsers, help=handler.__doc__
        ).set_defaults(run=handler)
    subparsers.choices["init"].add_argument(
        "--adopt",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="TABLE=PATH",
    )
    return parser


def create_bank_source(options: argparse.Namespace) -> BankSource:
    """Create a Parquet or JDBC source for the bank's tables from the CLI options."""
    if options.bank_folder:
        return ParquetBankSource(options.bank_folder)
    properties = dict(options.jdbc_option)
    if options.jdbc_user:
        properties["user"] = options.jdbc_user
    if options.jdbc_password_env:
        if options.jdbc_password_env not in os.environ:
            raise SystemExit(
                f"The environment variable {options.jdbc_password_env} is not set."
            )
        properties["password"] = os.environ[options.jdbc_password_env]
    return JdbcBankSource(
        options.jdbc_url, properties, options.jdbc_schema, options.jdbc_key_hash
    )


def _run_init(spark: SparkSession, options: argparse.Namespace) -> str:
    """Start a warehouse, empty or from existing Parquet tables."""
    return f"Created {create_warehouse(Warehouse(spark, options.warehouse), dict(options.adopt)).root}"


def _run_inventory(spark: SparkSession, options: argparse.Namespace) -> str:
    """List the landed files with their sizes and faults."""
    inventory_df = landing_inventory(_zone(spark, options)).orderBy(
        "file_dt", "kind", "file_name"
    )
    return "\n".join(
        "\t".join(map(str, row))
        for row in (inventory_df.columns, *inventory_df.collect())
    )


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> str:
    """Run the classic job for the oldest landed night."""
    warehouse = _open_existing_warehouse(spark, options)
    return _format_run_summary(
        warehouse,
        nightly.run_night(
            warehouse, _zone(spark, options), create_bank_source(options)
        ),
    )


def _run_backlog(spark: SparkSession, options: argparse.Namespace) -> str:
    """Run the classic job for all landed nights."""
    nights_loaded = nightly.run_backlog(
        _open_existing_warehouse(spark, options),
        _zone(spark, options),
        create_bank_source(options),
    )
    return f"Nights loaded: {nights_loaded}"


def _run_catch_up(spark: SparkSession, options: argparse.Namespace) -> str:
    """Run the corrected job on everything that has landed."""
    warehouse = _open_existing_warehouse(spark, options)
    return _format_run_summary(
        warehouse,
        catch_up.run_catch_up(
            warehouse, _zone(spark, options), create_bank_source(options)
        ),
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> str:
    """Load and archive the transaction files that have landed since the last call."""
    ingest.load_transactions(
        _open_existing_warehouse(spark, options), _zone(spark, options)
    )
    return "All new transaction files are loaded."


def _run_superseded(spark: SparkSession, options: argparse.Namespace) -> str:
    """List the warehouse's folders that the latest commit doesn't use."""
    return "\n".join(_open_existing_warehouse(spark, options).superseded_folders())


def _open_existing_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(
        spark, options.warehouse, options.export, options.free_storage
    )
    if warehouse.begin().number == 1:
        raise SystemExit(
            f"There is no warehouse in {options.warehouse}. Start one with 'init'."
        )
    return warehouse


def _zone(spark: SparkSession, options: argparse.Namespace) -> LandingZone:
    archive_path = options.archive or f"{options.landing}/archive"
    return LandingZone(spark, options.landing, archive_path, options.workbooks)


def _format_run_summary(warehouse: Warehouse, report_df: DataFrame | None) -> str:
    if report_df is None:
        return "No dated terminal list has landed, so there is nothing to load."
    return f"Rows added to the report: {report_df.count()}\nExport: {warehouse.export_place}"


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected a name, '=' and a value")
    return key, value

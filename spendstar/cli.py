"""Load credit-card statements into a star-schema warehouse, and report on them."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spendstar.jobs import maintenance, publish
from spendstar.jobs.export import export_new_rows
from spendstar.jobs.load import ConstraintViolation, load_archive, load_folder
from spendstar.operators.adhoc import run_query
from spendstar.operators.audits import data_dictionary, table_profiles
from spendstar.queries.catalog import QUERIES
from spendstar.session import build_session, small_files_conf
from spendstar.sources.database import Database, read_star
from spendstar.sources.statements import check_statement_files
from spendstar.sources.store import ConcurrentWrite, TableStore
from spendstar.sources.views import publish_views
from spendstar.sources.warehouse import (
    Warehouse,
    register_external_tables,
    open_warehouse,
)
from spendstar.streaming.ingest import start_statement_ingestion

log = logging.getLogger(__name__)

CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# The formats that a result can be written in, with their writers' options.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {"header": True, "sep": ";", "escape": '"'},
}


def _open_existing_warehouse(spark: SparkSession, location: str) -> Warehouse:
    warehouse = open_warehouse(spark, location)
    if not warehouse.version:
        raise FileNotFoundError(f"No warehouse at {location}.")
    return warehouse


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the files of a statement folder that a load would not read."""
    return (
        check_statement_files(spark, args.statements)
        .filter("verdict != 'ok'")
        .orderBy("file_name")
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder or an archive of statements in one run."""
    options = {
        "check_header": not args.any_header,
        "skip_loaded_files": args.skip_loaded,
        "replace_files": args.replace,
        "quarantine": args.quarantine,
        "respell": args.respell,
    }
    if args.archive:
        result = load_archive(
            spark.read.parquet(args.statements), args.warehouse, **options
        )
    else:
        result = load_folder(spark, args.statements, args.warehouse, **options)
    stats = result.stats
    print(
        f"Load {result.load_id}: {stats.status}, {stats.rows_loaded} of {stats.rows_read} lines loaded."
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load statements as they arrive, each exactly once."""
    with small_files_conf(spark):
        start_statement_ingestion(
            args.statements, open_warehouse(spark, args.warehouse), args.every
        ).awaitTermination()


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a warehouse from existing Parquet tables, without copying them."""
    register_external_tables(open_warehouse(spark, args.warehouse), args.data_dir)


def _describe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show what every column of the warehouse means, and what it holds."""
    return data_dictionary(
        _open_existing_warehouse(spark, args.warehouse).star
    ).orderBy("table_name", "column_no")


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store all audits and reports, and print where each one is."""
    _print_locations(
        publish.run_analytics(
            _open_existing_warehouse(spark, args.warehouse).star, args.results
        )
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the dashboard's data for a Parquet table of selections, and print where each table is."""
    star = _open_existing_warehouse(spark, args.warehouse).star
    selections = spark.read.parquet(args.selections)
    _print_locations(publish.refresh_dashboard(star, selections, args.results))


def _print_locations(store: TableStore) -> None:
    for name in sorted(store.names):
        print(name, *store.parts(name))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the warehouse's tables."""
    warehouse = _open_existing_warehouse(spark, args.warehouse)
    return run_query(
        warehouse.star,
        args.text,
        json.loads(args.parameters, parse_float=Decimal),
        warehouse.names,
    )


def _views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the newest version of a warehouse, or of stored results, readable as views of a metastore database."""
    publish_views(_open_existing_warehouse(spark, args.store), args.database)


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add to a relational database the members and facts that it lacks, and show fingerprints of its tables."""
    database = Database(
        args.url, json.loads(args.options_file.read_text()) if args.options_file else {}
    )
    export_new_rows(_open_existing_warehouse(spark, args.warehouse).star, database)
    return table_profiles(read_star(spark, database))


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep only the first load of every statement, and list those that had more."""
    return maintenance.remove_reloaded_facts(
        _open_existing_warehouse(spark, args.warehouse)
    )[1]


def _relink(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give facts with an unknown category or merchant the default one; quarantine those without date or card."""
    maintenance.repair_orphan_facts(_open_existing_warehouse(spark, args.warehouse))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the folders of many runs, and print those that the newest version no longer reads."""
    print(
        *maintenance.compact(
            _open_existing_warehouse(spark, args.warehouse)
        ).unused_folders(),
        sep="\n",
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries on a folder of Parquet tables."""
    return QUERIES[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendstar", description=__doc__)
    parser.add_argument(
        "--output",
        help="write a resulting table to this new folder instead of showing it",
    )
    parser.add_argument(
        "--format",
        choices=_FORMAT_OPTIONS,
        default="parquet",
        help="of --output (default: %(default)s)",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to show (default: %(default)s)",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: CommandHandler, *positional: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        for name in positional:
            own.add_argument(name)
        return own

    add(_check, "statements")
    load = add(_load, "statements", "warehouse")
    load.add_argument(
        "--archive",
        action="store_true",
        help="read a Parquet table of file_name and content instead",
    )
    again = load.add_mutually_exclusive_group()
    again.add_argument(
        "--skip-loaded",
        action="store_true",
        help="pass over files that the warehouse has facts from",
    )
    again.add_argument(
        "--replace",
        action="store_true",
        help="move the earlier facts of such files to the history",
    )
    load.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad lines aside instead of failing",
    )
    load.add_argument(
        "--any-header",
        action="store_true",
        help="take the columns by position, whatever their titles",
    )
    load.add_argument(
        "--respell",
        action="store_true",
        help="also read spellings such as 2026-03-05 and 1.234,56",
    )
    watch = add(_watch, "statements", "warehouse")
    watch.add_argument(
        "--every", help="keep running at this interval, as in '1 minute'"
    )
    add(_adopt, "data_dir", "warehouse")
    add(_describe, "warehouse")
    add(_reports, "warehouse", "results")
    add(_dashboard, "warehouse", "selections", "results")
    add(_sql, "warehouse", "text").add_argument(
        "--parameters", default="{}", help="JSON values of the :name markers"
    )
    add(_views, "store", "database")
    export = add(_export, "warehouse", "url")
    export.add_argument(
        "--options-file",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    )
    add(_repair, "warehouse")
    add(_relink, "warehouse")
    add(_compact, "warehouse")
    query = add(_query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if its input is missing or refused."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendstar").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (
        FileNotFoundError,
        AnalysisException,
        ConstraintViolation,
        ConcurrentWrite,
    ) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.save(args.output, args.format, **_FORMAT_OPTIONS[args.format])
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0

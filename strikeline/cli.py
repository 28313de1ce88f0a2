"""Command-line interface for the scheduled jobs and named queries."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from strikeline.catalog import get_all_queries
from strikeline.functions.conventions import CONVENTIONS
from strikeline.jobs import (
    backfill,
    contracts,
    corrections,
    loading,
    publishing,
    refresh,
    versions,
)
from strikeline.operators.frames import MissingColumnsError
from strikeline.operators.quotes import is_late
from strikeline.quality.validation import quarantine_quotes
from strikeline.session import build_session
from strikeline.sources.database import (
    CREDENTIAL_ENV_VARS,
    WRITE_MODES,
    Database,
    get_session_database,
)
from strikeline.sources.supplier_files import read_supplier_folder
from strikeline.sources.tables import Tables
from strikeline.streaming.jobs import STREAMS

_OPTIONS = {
    "data": dict(required=True, help="folder with the raw Parquet tables"),
    "quotes": dict(required=True, help="quote CSV file or folder"),
    "rates": dict(required=True, help="rate CSV file"),
    "dividends": dict(required=True, help="dividend CSV file"),
    "files": dict(required=True, help="the supplier's folder"),
    "symbol": dict(help="the underlying, for files without a symbol column"),
    "output": dict(required=True, help="folder of the table to write"),
    "quarantine": dict(required=True, help="folder for what is rejected"),
    "report": dict(
        help="new folder for the whole result; without it the first rows are shown"
    ),
    "create": dict(action="store_true", help="make the table's first load"),
    "append": dict(action="store_true", help="add to existing tables"),
    "mode": dict(
        choices=WRITE_MODES,
        default="errorifexists",
        help="overwrite replaces only the dates written",
    ),
    "url": dict(
        help=f"JDBC URL, by default the session's; the login is in {' and '.join(CREDENTIAL_ENV_VARS.values())}"
    ),
    "table": dict(required=True, help="database table"),
    "connections": dict(
        type=int,
        default=Database.connections,
        help="most database connections at a time",
    ),
    "jdbc-option": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="passed on to Spark",
    ),
    "convention": dict(
        choices=CONVENTIONS, default="textbook", help="the formulas to use"
    ),
    "date": dict(
        type=date.fromisoformat, required=True, help="trade date, as in 2022-01-03"
    ),
    "first": dict(type=date.fromisoformat, default=date.min, help="first trade date"),
    "last": dict(type=date.fromisoformat, default=date.max, help="last trade date"),
    "history": dict(required=True, help="folder of the version history"),
    "instant": dict(
        type=datetime.fromisoformat,
        required=True,
        help="as in 2022-01-03T21:00; UTC unless it says",
    ),
    "load-no": dict(
        type=int, required=True, help="the number under which new contracts are entered"
    ),
    "every": dict(
        help="interval such as '1 minute'; without it the job ends once it has caught up"
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is None:
        for name, query in get_all_queries().items():
            print(f"{name:30}{query.__doc__}")
        return
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except MissingColumnsError as error:
        parser.exit(1, f"{error}\n")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(get_all_queries()[args.name](spark, args.data), args.report)


def _run_to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    input_paths = args.quotes, args.rates, args.dividends
    options = {"convention": CONVENTIONS[args.convention], "symbol": args.symbol}
    publishing.quotes_to_database(
        spark,
        *input_paths,
        _build_database_config(spark, args),
        args.table,
        args.mode,
        **options,
    )


def _run_append_day(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Tables(spark, args.data).market(raw_quotes=True)
    convention = CONVENTIONS[args.convention]
    publishing.append_daily_analytics(
        *inputs, args.date, _build_database_config(spark, args), args.table, convention
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Tables(spark, args.data).market(raw_quotes=True)
    convention = CONVENTIONS[args.convention]
    written_dates = backfill.backfill_analytics(
        *inputs, args.output, args.first, args.last, convention=convention
    )
    print(f"Finished {len(written_dates)} trade dates.")


def _run_load_quotes(spark: SparkSession, args: argparse.Namespace) -> None:
    loading.load_quotes(spark, args.quotes, args.output, args.mode, args.symbol)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    loading.ingest_quote_files(
        read_supplier_folder(spark, args.files), args.output, args.quarantine, args.mode
    )


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    quarantine_quotes(
        Tables(spark, args.data).raw("option_quotes"),
        args.output,
        args.quarantine,
        args.append,
    )


def _run_merge_corrections(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = Tables(spark, args.data)
    if args.create:
        corrections.store_quotes(tables.raw("option_quotes"), args.output)
    corrections.merge_corrections(
        tables.raw("quote_corrections"), args.output, args.quarantine
    )


def _run_refresh_late(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = Tables(spark, args.data)
    quotes, *market_data = tables.market(raw_quotes=True)
    if args.create:
        refresh.store_prepared_quotes(quotes, *market_data, args.output)
    else:
        late_quotes = tables.quotes().filter(is_late())
        _print_change_summary(
            refresh.refresh_late_chains(quotes, late_quotes, *market_data, args.output),
            args,
        )


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = Tables(spark, args.data)
    quotes, *market_data = tables.market(raw_quotes=True)
    if args.create:
        refresh.store_implied_vols(quotes, *market_data, args.output)
    quote_corrections = tables.raw("quote_corrections")
    _print_change_summary(
        refresh.restate_corrected_chains(
            quotes, quote_corrections, *market_data, args.output
        ),
        args,
    )


def _run_load_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = Tables(spark, args.data)
    versions.load_versions(
        tables.raw("option_quotes"), tables.raw("quote_corrections"), args.history
    )


def _run_quotes_at(spark: SparkSession, args: argparse.Namespace) -> None:
    timestamp = args.instant.replace(tzinfo=args.instant.tzinfo or UTC)
    _write_or_show(
        versions.quotes_at(
            versions.read_version_history(spark, args.history), timestamp
        ),
        args.report,
    )


def _run_load_contracts(spark: SparkSession, args: argparse.Namespace) -> None:
    closing_quotes = (
        Tables(spark, args.data)
        .closing()
        .filter(f"trade_dt BETWEEN DATE '{args.first}' AND DATE '{args.last}'")
    )
    contracts.load_closing_quotes(closing_quotes, args.output, args.load_no)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    STREAMS[args.name](
        Tables(spark, args.data), args.output, args.every
    ).awaitTermination()


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


def _print_change_summary(changes: DataFrame, args: argparse.Namespace) -> None:
    _write_or_show(changes, args.report)
    print(
        f"{changes.count()} changes were added to {refresh.change_log_path(args.output)}."
    )


def _build_database_config(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(
        args.url or get_session_database(spark).url,
        dict(args.jdbc_option),
        args.connections,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strikeline", description="Option-chain analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable | None, description: str, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    quote_options = ("quotes", "symbol")
    database_options = ("url", "table", "connections", "jdbc-option", "convention")
    incremental_options = ("data", "output", "create")

    to_database_parser = add_command(
        "to-database",
        _run_to_database,
        "price CSV files",
        *quote_options,
        "rates",
        "dividends",
        *database_options,
    )
    to_database_parser.add_argument("--mode", choices=WRITE_MODES, default="overwrite")
    add_command(
        "append-day",
        _run_append_day,
        "add one trade date to a database table",
        "data",
        "date",
        *database_options,
    )
    add_command(
        "backfill",
        _run_backfill,
        "build or resume the history",
        "data",
        "output",
        "first",
        "last",
        "convention",
    )
    add_command(
        "load-quotes",
        _run_load_quotes,
        "store quote files as a typed table",
        *quote_options,
        "output",
        "mode",
    )
    add_command(
        "ingest",
        _run_ingest,
        "load quote files whose layouts differ",
        "files",
        "output",
        "quarantine",
        "mode",
    )
    add_command(
        "validate",
        _run_validate,
        "set faulty quotes aside",
        "data",
        "output",
        "quarantine",
        "append",
    )
    add_command(
        "merge-corrections",
        _run_merge_corrections,
        "apply corrections to stored quotes",
        *incremental_options,
        "quarantine",
    )
    add_command(
        "refresh-late",
        _run_refresh_late,
        "take late quotes into stored prepared quotes",
        *incremental_options,
        "report",
    )
    add_command(
        "restate",
        _run_restate,
        "restate stored implied volatilities after corrections",
        *incremental_options,
        "report",
    )
    add_command(
        "load-versions",
        _run_load_versions,
        "add quotes and corrections to the version history",
        "data",
        "history",
    )
    add_command(
        "quotes-at",
        _run_quotes_at,
        "list the quotes that were valid at an instant",
        "history",
        "instant",
        "report",
    )
    contract_options = ("data", "output", "load-no", "first", "last")
    add_command(
        "load-contracts",
        _run_load_contracts,
        "store closing quotes under lasting contract ids",
        *contract_options,
    )
    stream_parser = add_command(
        "stream",
        _run_stream,
        "start or resume a job on the live feeds",
        "data",
        "output",
        "every",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    query_parser = add_command("query", _query, "run a named query", "data", "report")
    query_parser.add_argument("name", choices=get_all_queries(), metavar="NAME")
    add_command("list", None, "list the named queries")
    return parser

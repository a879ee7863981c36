"""Settle card payments, publish bank files and reports, and run analytics queries."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillsweep.catalog import QUERIES, run_store_query
from tillsweep.errors import SettingError, TillsweepError
from tillsweep.operators.calendar import Period
from tillsweep.plans.banking import register
from tillsweep.plans.banking.bank_file import FILE_LIMITS
from tillsweep.plans.banking.publishing import Dispatch, pay_and_publish
from tillsweep.plans.banking.records import read_bank_files, scan_bank_files
from tillsweep.plans.banking.recovery import recover_crashed_days
from tillsweep.plans.banking.reissue import reissue_bank_files, get_withheld_days
from tillsweep.plans.banking.restore import RESTORED, restore_files
from tillsweep.plans.banking.summary import publish_summaries
from tillsweep.plans.feed.export import export_transactions
from tillsweep.plans.feed.takings import upsert_takings
from tillsweep.plans.fraud.report import publish_report
from tillsweep.plans.fraud.watchlist import update_watchlist
from tillsweep.plans.models.classifier import train_and_score
from tillsweep.plans.settlement.archive import close_month
from tillsweep.plans.settlement.books import Books
from tillsweep.plans.settlement.daily import DailySettlement
from tillsweep.plans.settlement.payouts import BatchLimits
from tillsweep.plans.settlement.repair import release_orphans
from tillsweep.plans.settlement.runs import REFUSAL_REMARKS, run_log
from tillsweep.plans.settlement.settle import Terms
from tillsweep.plans.settlement.snapshot import retire_store, write_snapshot
from tillsweep.session import build_session
from tillsweep.sources.scratch import materialize
from tillsweep.sources.settings import Settings
from tillsweep.sources.store import Store
from tillsweep.sources.tables import Tables
from tillsweep.streaming import (
    alerts,
    balances,
    bursts,
    hourly,
    ingest,
    matching,
    settlement,
)
from tillsweep.streaming.runner import Pace

log = logging.getLogger("tillsweep")

EXIT_FAILED = 1
EXIT_REJECTED = 3
EXIT_AUDIT_FINDINGS = 4

STREAMS = "ingest", "settlement", "balances", "alerts", "hourly", "bursts", "matching"
BOOK_VIEWS = {
    "transactions": Books.transactions,
    "live": Books.live_transactions,
    "ledger": Books.ledger,
    "files": Books.bank_files,
    "filed": register.filed_entries,
    "held": Books.held_merchants,
    "quarantine": Books.quarantine,
    "runs": run_log,
}

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_MONTH_ARG_OPTIONS = {
    "type": lambda text: date.fromisoformat(f"{text}-01"),
    "metavar": "YYYY-MM",
}
_ARGUMENTS = {
    "--input": {"required": True, "help": "folder of input tables"},
    "--store": {"required": True, "help": "folder in which the jobs keep their tables"},
    "--tag": {"required": True, "help": "last part of the documents' names"},
    "--documents": {
        "help": "folder for bank files and reports; default: OUTPUT_DIRECTORY"
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "wall-clock time of the run; default now",
    },
    "--retry": {
        "action": "store_true",
        "help": "run again on a day that has had no success",
    },
    "--split": {
        "action": "store_true",
        "help": "spread a large day over several bank files",
    },
    "--bulk": {"action": "store_true", "help": "also load the feed of large charges"},
    "--first": {"required": True, **_DATE_ARG_OPTIONS},
    "--last": {"help": "default: the first day", **_DATE_ARG_OPTIONS},
    "--month": {"required": True, **_MONTH_ARG_OPTIONS},
    "--adopt": {
        "action": "store_true",
        "help": "first register the ledger's earlier files",
    },
    "--force": {
        "action": "store_true",
        "help": "also displace a valid file of other payments",
    },
    "--retire": {
        "action": "store_true",
        "help": "let the store take no further changes",
    },
    "--held-from": {
        "required": True,
        "help": "first day of the test verdicts",
        **_DATE_ARG_OPTIONS,
    },
    "--folder": {"required": True, "help": "folder to read"},
    "--to": {"required": True, "help": "folder to write"},
    "--output": {
        "help": "new folder for the result as Parquet; default: print its first rows"
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; default: catch up"
    },
    "stream": {"choices": STREAMS},
    "view": {"choices": BOOK_VIEWS},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
}

Command = Callable[[SparkSession, Namespace], int | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as help text.

    An argument in brackets is optional for this command.
    """

    def decorator(function: Command) -> Command:
        _COMMANDS[function] = arguments
        return function

    return decorator


@command(
    "--input",
    "--store",
    "--tag",
    "--documents",
    "--as-of",
    "--retry",
    "--split",
    "--bulk",
)
def daily(spark: SparkSession, args: Namespace) -> int:
    """Load the feed, pay merchants, and write the bank file and the summary."""
    run = _build_daily_job(spark, args).run(args.as_of or _now(), retry=args.retry)
    log.info("run %d: %s", run.run_id, "completed" if run.admitted else REFUSAL_REMARKS)
    return 0 if run.admitted else EXIT_REJECTED


@command(
    "--input",
    "--store",
    "--tag",
    "--documents",
    "--first",
    "--last",
    "--split",
    "--bulk",
)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill the daily job for each incomplete day in a date range, in order."""
    _build_daily_job(spark, args).catch_up(_get_period(args))


@command("--input", "--store")
def load(spark: SparkSession, args: Namespace) -> None:
    """Load the feed's new transactions without settling them."""
    _open_books(spark, args).load_feed()


@command("--input", "--store", "--tag", "--documents", "--as-of", "--split")
def settle(spark: SparkSession, args: Namespace) -> None:
    """Settle loaded transactions and publish the bank file, even if already run that day."""
    books = _open_books(spark, args)
    terms = Terms.check(books.tables)
    dispatch = _build_dispatch(books, args, _get_batch_limits(args))
    for path in pay_and_publish(books, terms, dispatch, args.as_of or _now()):
        log.info("published %s", path)


@command("--input", "--store", "--tag", "--documents", "--output")
def recover(spark: SparkSession, args: Namespace) -> None:
    """Post the debit and publish the documents for each day that crashed after posting credits."""
    books = _open_books(spark, args)
    _write_or_show(recover_crashed_days(books, _build_dispatch(books, args)), args)


@command("--input", "--store", "--tag", "--documents", "--first", "--last")
def summary(spark: SparkSession, args: Namespace) -> None:
    """Publish the banking summary for one day or for each day in a date range."""
    books = _open_books(spark, args)
    folder = _resolve_output_folder(books, args)
    publish_summaries(
        books.ledger(), _get_period(args), args.tag, folder, books.bank_files()
    )


@command("--input", "--store", "--tag", "--documents", "--as-of")
def fraud_report(spark: SparkSession, args: Namespace) -> None:
    """Publish the transaction history of every card with a balance discontinuity."""
    books = _open_books(spark, args)
    today = (args.as_of or _now()).date()
    publish_report(
        books.transactions(), today, args.tag, _resolve_output_folder(books, args)
    )


@command("--input", "--store", "--tag", "--documents", "--split", "--output")
def reissue(spark: SparkSession, args: Namespace) -> None:
    """Republish the bank file for every valid ledger day, and list the days withheld."""
    books = _open_books(spark, args)
    reissue_bank_files(books, _build_dispatch(books, args), by_batch=args.split)
    _write_or_show(get_withheld_days(books), args)


@command("--input", "--store", "--documents", "--adopt", "--output")
def audit(spark: SparkSession, args: Namespace) -> int:
    """List bank files that are missing, altered, unregistered or inconsistent with the ledger."""
    books = _open_books(spark, args)
    folder = _resolve_output_folder(books, args)
    if args.adopt:
        log.info(
            "adopted %d files", register.register_legacy_files(books, folder).count()
        )
    audit_df = register.audit_folder(books, folder)
    findings_df = materialize(audit_df.where(audit_df["finding"] != register.OK))
    _write_or_show(findings_df, args)
    return 0 if findings_df.isEmpty() else EXIT_AUDIT_FINDINGS


@command(
    "--input", "--store", "--documents", "--first", "--last", "--force", "--output"
)
def restore(spark: SparkSession, args: Namespace) -> int:
    """Rebuild a period's missing and altered bank files, byte for byte as they were published."""
    books = _open_books(spark, args)
    report_df = restore_files(
        books, _resolve_output_folder(books, args), _get_period(args), args.force
    )
    _write_or_show(report_df, args)
    return (
        0
        if report_df.where(report_df["outcome"] != RESTORED).isEmpty()
        else EXIT_AUDIT_FINDINGS
    )


@command("--input", "--store", "--month", "--output")
def close(spark: SparkSession, args: Namespace) -> None:
    """Archive a month's paid and reconciled transactions, and report what remains unarchived."""
    _write_or_show(close_month(_open_books(spark, args), args.month), args)


@command("--input", "--store", "--month", "--output")
def archive(spark: SparkSession, args: Namespace) -> None:
    """Read one closed month's transactions without scanning other months."""
    _write_or_show(_open_books(spark, args).archived(args.month), args)


@command("--folder", "--store", "--output")
def scan(spark: SparkSession, args: Namespace) -> None:
    """Parse a folder of bank files into payment records, and quarantine malformed lines."""
    _write_or_show(
        scan_bank_files(read_bank_files(spark, args.folder), Store(spark, args.store)),
        args,
    )


@command("--input", "--store", "--output")
def repair(spark: SparkSession, args: Namespace) -> None:
    """Release orphaned transactions that are marked as paid but have no matching credit."""
    _write_or_show(release_orphans(_open_books(spark, args)), args)


@command("--input", "--store", "--to")
def export(spark: SparkSession, args: Namespace) -> None:
    """Export all transactions for downstream systems, overwriting the previous export."""
    export_transactions(_open_books(spark, args).transactions(), args.to)


@command("--input", "--store", "--to", "--retire")
def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write a snapshot of the current books to a new folder of input tables."""
    write = retire_store if args.retire else write_snapshot
    write(_open_books(spark, args), args.to)


@command("view", "--input", "--store", "--output")
def show(spark: SparkSession, args: Namespace) -> None:
    """Show the selected view of the books."""
    _write_or_show(BOOK_VIEWS[args.view](_open_books(spark, args)), args)


@command("--input", "--store", "--output")
def takings(spark: SparkSession, args: Namespace) -> None:
    """Upsert the stored daily takings from the feed's new transactions."""
    tables = Tables(spark, args.input)
    store = Store(spark, args.store)
    _write_or_show(
        upsert_takings(store, tables.feed, tables.transactions, tables.owners), args
    )


@command("--input", "--store", "--output")
def watchlist(spark: SparkSession, args: Namespace) -> None:
    """Update the stored watchlist of flagged cards from the feed's new transactions."""
    tables = Tables(spark, args.input)
    store = Store(spark, args.store)
    _write_or_show(update_watchlist(store, tables.feed, tables.transactions), args)


@command("--input", "--store", "--held-from", "--output")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the fraud model, and score every card."""
    books = _open_books(spark, args)
    reviews_df = books.tables.card_reviews
    _write_or_show(
        train_and_score(books.store, books.transactions(), reviews_df, args.held_from),
        args,
    )


@command("stream", "--input", "--store", "[--tag]", "--documents", "--every")
def follow(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming query over new files in the input table folders."""
    books = _open_books(spark, args)
    tables = books.tables
    store_dir = args.store
    trigger = Pace(interval=args.every)
    feed_path, txns_path, ledger_path = map(
        tables.path, ("txn_feed", "card_txns", "ledger_entries")
    )
    launchers = {
        "ingest": lambda: ingest.start(tables, feed_path, store_dir, trigger),
        "settlement": lambda: settlement.start(
            tables,
            txns_path,
            store_dir,
            Terms.check(tables),
            _build_dispatch(books, args),
            _now,
            trigger,
        ),
        "balances": lambda: balances.start(tables, feed_path, store_dir, trigger),
        "alerts": lambda: alerts.start(spark, txns_path, store_dir, trigger),
        "hourly": lambda: hourly.start(spark, txns_path, store_dir, trigger),
        "bursts": lambda: bursts.start(spark, txns_path, store_dir, trigger),
        "matching": lambda: matching.start(
            spark, txns_path, ledger_path, store_dir, trigger
        ),
    }
    launchers[args.stream]().awaitTermination()


@command("--input", "--store", "--tag", "--documents", "--as-of")
def sweep(spark: SparkSession, args: Namespace) -> None:
    """Run the month-end sweep of balances carried forward by a stopped settlement stream."""
    books = _open_books(spark, args)
    settlement.run_month_end_sweep(
        books,
        Terms.check(books.tables),
        _build_dispatch(books, args),
        args.as_of or _now(),
    )


@command("name", "--input", "[--store]", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the input tables or, with --store, on the store's current state."""
    if args.store:
        _write_or_show(run_store_query(spark, args.name, args.input, args.store), args)
    else:
        _write_or_show(QUERIES[args.name](spark, args.input), args)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillsweep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, arguments in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=function)
        for argument in arguments:
            flag = argument.strip("[]")
            overrides = {} if flag == argument else {"required": False}
            subparser.add_argument(flag, **_ARGUMENTS[flag] | overrides)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(), args) or 0
    except TillsweepError as error:
        log.error("%s", error)
        return EXIT_FAILED


def _now() -> datetime:
    return datetime.now().replace(microsecond=0)


def _get_period(args: Namespace) -> Period:
    return Period(args.first, args.last or args.first)


def _build_daily_job(spark: SparkSession, args: Namespace) -> DailySettlement:
    return DailySettlement(
        spark,
        args.input,
        args.store,
        args.tag,
        _get_batch_limits(args),
        args.documents,
        args.bulk,
    )


def _get_batch_limits(args: Namespace) -> BatchLimits | None:
    return FILE_LIMITS if args.split else None


def _build_dispatch(
    books: Books, args: Namespace, limits: BatchLimits | None = None
) -> Dispatch:
    if not args.tag:
        raise SettingError("bank files need a --tag")
    return Dispatch.check(books, args.tag, args.documents, limits)


def _open_books(spark: SparkSession, args: Namespace) -> Books:
    return Books.open(spark, args.input, args.store)


def _resolve_output_folder(books: Books, args: Namespace) -> str:
    return args.documents or Settings(books.tables.parameters).output_folder(
        books.store.root
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)

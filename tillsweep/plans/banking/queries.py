"""Banking queries over a folder of input tables. Documents go to a new shared scratch directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, row_number, substring

from tillsweep.functions.accounts import bsb_text
from tillsweep.functions.rules import is_credit
from tillsweep.operators.calendar import Period
from tillsweep.plans.banking import records, reissue, summary
from tillsweep.plans.banking.bank_file import (
    SenderInfo,
    detail_line,
    render_footer,
    render_header,
)
from tillsweep.plans.banking.layout import FILE_PREFIX
from tillsweep.plans.banking.publishing import Dispatch, pay_and_publish
from tillsweep.plans.banking.recovery import recover_crashed_days
from tillsweep.plans.banking.register import (
    filed_entries,
    list_bank_file_names,
    build_file_paths,
)
from tillsweep.plans.banking.restore import restore_files
from tillsweep.plans.defaults import AS_OF, FILE_TAG, SUMMARY_DATE, TO_DATE
from tillsweep.plans.settlement.books import LEDGER, Books
from tillsweep.plans.settlement.ledger import control_totals
from tillsweep.plans.settlement.settle import Terms
from tillsweep.plans.settlement.snapshot import retire_store
from tillsweep.sources.documents import parse_file_date, read_documents
from tillsweep.sources.scratch import new_scratch_dir
from tillsweep.sources.settings import Settings, read_payer
from tillsweep.sources.store import Store
from tillsweep.sources.tables import Source, Tables, open_tables


def bank_file(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Settle the loaded transactions, publish the bank file and return its lines."""
    books = Books.trial(spark, source)
    terms = Terms.check(books.tables)
    paths = pay_and_publish(
        books, terms, _build_trial_dispatch(books, FILE_TAG, terms), as_of
    )
    return read_documents(spark, paths).select("line_no", "line")


def settle_and_publish(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one AM settlement, a feed load and two PM settlements; return the published records."""
    tables = open_tables(spark, source)
    store_dir = new_scratch_dir(spark, "books")

    def run_settlement(tag: str) -> None:
        books = Books.open(spark, tables, store_dir)
        terms = Terms.check(tables)
        pay_and_publish(books, terms, _build_trial_dispatch(books, tag, terms), as_of)

    run_settlement("AM")
    Books.open(spark, tables, store_dir).load_feed()
    run_settlement("PM")
    run_settlement("PM")

    books = Books.open(spark, tables, store_dir)
    ledger_entries = books.store.read(LEDGER).select("lodgement_nr", "merchant_id")
    settled = books.settled().where(col("lodgement_nr").startswith(f"{as_of:%Y%m%d}"))
    settled_counts = settled.groupBy("lodgement_nr").agg(
        count("*").alias("stamped_rows")
    )
    return (
        records.parse_payment_records(records.read_bank_files(spark, store_dir))
        .join(ledger_entries, "lodgement_nr", "left")
        .join(settled_counts, "lodgement_nr", "left")
        .select(
            *("file_name", "line_no", "lodgement_nr", "tran_code", "bsb", "account_nr"),
            *("amount_cents", "merchant_id", "stamped_rows"),
        )
        .fillna(0, "stamped_rows")
    )


def bank_file_register(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a day of settlements, switching stores partway, and describe the folder's bank files.

    Each file is read back and joined to its registered credit total and the summary's trailer line.
    """
    folder, snapshot_dir, store_dir = (
        new_scratch_dir(spark, name) for name in ("bank", "snapshot", "books")
    )

    def run_settlement(books: Books) -> Books:
        terms = Terms.check(books.tables)
        pay_and_publish(
            books, terms, Dispatch.check(books, FILE_TAG, folder, terms=terms), as_of
        )
        return books

    retire_store(run_settlement(Books.trial(spark, source)), snapshot_dir)
    tables = Tables(spark, snapshot_dir)
    Books.open(spark, tables, store_dir).load_feed()
    run_settlement(Books.open(spark, tables, store_dir))
    books = run_settlement(Books.open(spark, tables, store_dir))
    period = Period(as_of.date(), as_of.date())
    summary.publish_summaries(
        books.ledger(), period, FILE_TAG, folder, books.bank_files()
    )

    published = (
        records.parse_payment_records(records.read_bank_files(spark, folder))
        .groupBy("file_name", parse_file_date(FILE_PREFIX).alias("day"))
        .agg(
            F.min("lodgement_nr").alias("first_lodgement_nr"),
            F.max("lodgement_nr").alias("last_lodgement_nr"),
            count_if(is_credit()).alias("credit_count"),
            *control_totals(),
        )
    )
    credits = filed_entries(books).where(is_credit())
    ledger_totals = credits.groupBy("file_name").agg(
        F.sum("amount_cents").alias("booked_cents")
    )
    trailers = (
        read_documents(spark, folder, "*.txt")
        .where(col("line").startswith(summary.BANK_FILE_LABEL))
        .select(
            parse_file_date(summary.FILE_PREFIX).alias("day"),
            col("line").alias("summary_line"),
        )
    )
    file_no = row_number().over(Window.partitionBy("day").orderBy("first_lodgement_nr"))
    return (
        published.join(ledger_totals, "file_name", "left")
        .join(trailers, "day", "left")
        .select(
            *(
                file_no.alias("file_no"),
                "file_name",
                "first_lodgement_nr",
                "last_lodgement_nr",
            ),
            *(
                "credit_count",
                "credit_cents",
                "debit_cents",
                "booked_cents",
                "summary_line",
            ),
        )
    )


def crashed_day_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Try to recover days that crashed before their debit was booked, and return the outcomes."""
    books = Books.trial(spark, source)
    return recover_crashed_days(books, _build_trial_dispatch(books, FILE_TAG))


def bank_file_reissue(spark: SparkSession, source: Source) -> DataFrame:
    """Republish the bank file for every valid ledger day and return the records read back."""
    books = Books.trial(spark, source)
    return reissue.reissue_bank_files(
        books, _build_trial_dispatch(books, FILE_TAG)
    ).select(
        "file_name",
        "line_no",
        "bsb",
        "account_nr",
        "tran_code",
        "amount_cents",
        "lodgement_nr",
    )


def bank_file_restore(
    spark: SparkSession, source: Source, period: Period = TO_DATE
) -> DataFrame:
    """Verify that a lost bank folder can be restored from the books, byte for byte.

    Valid days are published to one folder and restored into another, which is then validated.
    """
    books = Books.trial(spark, source)
    restore_dir = new_scratch_dir(spark, "bank")
    reissue.reissue_bank_files(books, _build_trial_dispatch(books, FILE_TAG))
    report = restore_files(books, restore_dir, period)
    validation = records.validate_files(
        read_documents(
            spark,
            build_file_paths(restore_dir, list_bank_file_names(spark, restore_dir)),
        )
    )
    return report.join(validation, "file_name", "left").select(
        "business_date",
        "file_name",
        "outcome",
        "detail_count",
        "credit_cents",
        "is_valid",
    )


def bank_file_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Parse payment records from the archived bank files, quarantining malformed lines."""
    store = Store(spark, new_scratch_dir(spark, "bank-scan"))
    return records.scan_bank_files(open_tables(spark, source).bank_archive, store)


def bank_file_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the structure and control totals of each archived bank file."""
    return records.validate_files(open_tables(spark, source).bank_archive)


def archive_payouts_by_account(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate archived payments by account, matching them to merchants where possible."""
    tables = open_tables(spark, source)
    return records.payouts_by_account(
        tables.bank_archive, tables.merchants, tables.ledger
    )


def banking_summary(
    spark: SparkSession, source: Source, day: date = SUMMARY_DATE
) -> DataFrame:
    """Publish a day's banking summary and return its credit, debit and total lines."""
    tables = open_tables(spark, source)
    folder = new_scratch_dir(spark, "summaries")
    period = Period(day, day)
    lines = summary.publish_summaries(
        tables.ledger, period, FILE_TAG, folder, tables.bank_files
    )
    return lines.where(col("line_kind").isin("credit", "debit", "total")).drop(
        "file_name"
    )


def banking_summary_backfill(
    spark: SparkSession, source: Source, period: Period = TO_DATE
) -> DataFrame:
    """Backfill the summaries for a period and describe each written report."""
    tables = open_tables(spark, source)
    folder = new_scratch_dir(spark, "summaries")
    summary.publish_summaries(
        tables.ledger, period, FILE_TAG, folder, tables.bank_files
    )
    return summary.describe_reports(read_documents(spark, folder))


def format_bsb(spark: SparkSession, source: Source) -> DataFrame:
    """Return the merchants with their BSB (branch code) formatted as in output documents."""
    return open_tables(spark, source).merchants.withColumn("bsb_text", bsb_text())


def bank_header(spark: SparkSession, source: Source) -> DataFrame:
    """Render the bank file header record for each valid ledger day."""
    tables = open_tables(spark, source)
    line = render_header(col("business_date"), _load_sender_info(tables))
    return _get_valid_days(tables).select("business_date", line.alias("line"))


def bank_details(spark: SparkSession, source: Source) -> DataFrame:
    """Render the detail record for every ledger entry that fits the layout."""
    valid_entries = open_tables(spark, source).ledger.where(
        reissue.fits_detail_record()
    )
    return valid_entries.select("lodgement_nr", detail_line().alias("line"))


def bank_footer(spark: SparkSession, source: Source) -> DataFrame:
    """Render the bank file footer record for each valid ledger day."""
    tables = open_tables(spark, source)
    line = render_footer(_load_sender_info(tables))
    return _get_valid_days(tables).select("business_date", line.alias("line"))


def ledger_for_date(
    spark: SparkSession, source: Source, day: date = SUMMARY_DATE
) -> DataFrame:
    """Return a day's ledger entries, with titles truncated to the summary's column width."""
    title = substring("title", 1, summary.COLUMNS["Merchant Name"]).alias("title")
    entries = summary.filter_entries_by_period(
        open_tables(spark, source).ledger, Period(day, day)
    )
    return entries.select(
        "merchant_id", "bsb", "account_nr", "tran_code", "amount_cents", title
    )


def debit_credit_split(spark: SparkSession, source: Source) -> DataFrame:
    """Split ledger amounts into debit and credit columns, omitting the merchant on debits."""
    return summary.split_debit_credit(open_tables(spark, source).ledger)


def summary_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Render the summary line for every ledger entry."""
    return open_tables(spark, source).ledger.select(
        "lodgement_nr",
        "created_ts",
        summary.entry_kind().alias("line_kind"),
        summary.entry_line().alias("line"),
    )


def summary_totals(
    spark: SparkSession, source: Source, period: Period = TO_DATE
) -> DataFrame:
    """Return the debit and credit totals shown in each day's summary."""
    entries = summary.filter_entries_by_period(
        open_tables(spark, source).ledger, period
    )
    return summary.daily_totals(entries, period).drop("net_cents")


def _load_sender_info(tables: Tables) -> SenderInfo:
    settings = Settings(tables.parameters)
    return SenderInfo.of(read_payer(tables.organisations, settings), settings)


def _build_trial_dispatch(
    books: Books, tag: str, terms: Terms | None = None
) -> Dispatch:
    return Dispatch.check(books, tag, f"{books.store.root}/documents", terms=terms)


def _get_valid_days(tables: Tables) -> DataFrame:
    return reissue.validate_ledger_days(tables.ledger).where(isnull("withheld_reason"))

"""Settlement queries over a directory of input tables.

Queries that run a job are dry runs: they write their store and output documents to a new location
in the shared scratch directory and leave the production books unchanged.
"""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from tillsweep.functions.accounts import has_sound_account
from tillsweep.functions.nulls import total
from tillsweep.functions.rules import is_credit, is_settled, payout_threshold
from tillsweep.functions.times import truncate_to_date
from tillsweep.operators.calendar import Period
from tillsweep.operators.joins import sum_by_merchant
from tillsweep.plans.banking.bank_file import FILE_LIMITS
from tillsweep.plans.banking.records import (
    parse_payment_records,
    read_bank_files,
    validate_files,
)
from tillsweep.plans.defaults import (
    AS_OF,
    FILE_TAG,
    MISSED_DAYS,
    MONTH_END_AS_OF,
    PAST_MONTHS,
    TODAY,
)
from tillsweep.plans.fraud.breaks import card_history
from tillsweep.plans.settlement import ledger, payouts, runs
from tillsweep.plans.settlement.archive import (
    close_month,
    transactions_with_archive_month,
)
from tillsweep.plans.settlement.books import LEDGER, PAYOUTS, SETTLED, Books
from tillsweep.plans.settlement.daily import DailySettlement
from tillsweep.plans.settlement.drills import killed_after
from tillsweep.plans.settlement.payouts import BatchLimits
from tillsweep.plans.settlement.repair import release_orphans
from tillsweep.plans.settlement.settle import Terms, decide_payouts, settle
from tillsweep.plans.settlement.snapshot import get_live_tables
from tillsweep.sources.scratch import materialize, new_scratch_dir
from tillsweep.sources.settings import Payer, Settings, read_minimum_cents, read_payer
from tillsweep.sources.tables import Source, Tables, open_tables


def daily_settlement(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the full daily job and return the ledger entries it posts."""
    job = _build_dry_run_job(spark, source)
    job.run(as_of)
    entries = job.books().store.read(LEDGER)
    return entries.select(
        "lodgement_nr",
        "tran_code",
        "merchant_id",
        "bsb",
        "account_nr",
        "title",
        "amount_cents",
    )


def month_end_settlement(
    spark: SparkSession, source: Source, as_of: datetime = MONTH_END_AS_OF
) -> DataFrame:
    """Run the daily job on the last day of a month and return each merchant's payout outcome."""
    job = _build_dry_run_job(spark, source)
    job.run(as_of)
    payouts_df = job.books().store.read(PAYOUTS)
    return payouts_df.select(
        "merchant_id", "txn_count", "total_cents", "outcome", "lodgement_nr"
    )


def split_settlement(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    limits: BatchLimits = FILE_LIMITS,
    with_bulk_feed: bool = True,
) -> DataFrame:
    """Run the daily job, splitting bank files as needed, and validate them by the bank's rules."""
    job = replace(
        _build_dry_run_job(spark, source), limits=limits, with_bulk_feed=with_bulk_feed
    )
    job.run(as_of)
    return validate_files(read_bank_files(spark, job.store_dir))


def settlement_catch_up(
    spark: SparkSession, source: Source, period: Period = MISSED_DAYS
) -> DataFrame:
    """Backfill missed days in order and return the credits posted."""
    job = _build_dry_run_job(spark, source)
    job.catch_up(period)
    paid = job.books().store.read(PAYOUTS).where(payouts.is_paid())
    amount = col("total_cents").alias("amount_cents")
    return paid.select(
        "business_date", "merchant_id", amount, "txn_count", "lodgement_nr"
    )


def daily_settlement_restart(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconcile credits to stamped transactions and bank records after a crash and two retries."""
    crashed_job = _build_dry_run_job(spark, source)
    with killed_after(crashed_job, LEDGER.name):
        crashed_job.run(as_of)
    job = replace(crashed_job)
    job.run(as_of, retry=True)
    job.run(as_of, retry=True)

    books = job.books()
    stamped_totals = (
        books.settled()
        .where(col("lodgement_nr").startswith(f"{as_of:%Y%m%d}"))
        .groupBy("lodgement_nr")
        .agg(
            count("*").alias("stamped_rows"),
            total("amount_cents").alias("stamped_cents"),
        )
    )
    bank_record_counts = (
        parse_payment_records(read_bank_files(spark, job.store_dir))
        .groupBy("lodgement_nr")
        .agg(count("*").alias("bank_lines"))
    )
    return (
        books.store.read(LEDGER)
        .where(is_credit())
        .join(stamped_totals, "lodgement_nr", "left")
        .join(bank_record_counts, "lodgement_nr", "left")
        .select(
            "merchant_id", "amount_cents", "stamped_rows", "stamped_cents", "bank_lines"
        )
        .fillna(0)
    )


def daily_settlement_run_log(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the run log after a run and a rerun, then a crashed run and a rerun the next day."""
    job = _build_dry_run_job(spark, source)
    # Freeze the timer so that end times equal start times and the log is deterministic.
    job.timer = lambda: 0
    one_hour = timedelta(hours=1)
    one_day = timedelta(days=1)
    job.run(as_of)
    job.run(as_of + one_hour)
    with killed_after(job, "commit"):
        job.run(as_of + one_day)
    job.run(as_of + one_day + one_hour)
    return runs.run_log(job.books())


def live_books_analysis(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    month_end: datetime = MONTH_END_AS_OF,
) -> DataFrame:
    """Return each merchant's live position before a daily run, after it and after month end."""
    job = _build_dry_run_job(spark, source)

    def get_positions(stage: str) -> DataFrame:
        positions = _compute_merchant_positions(spark, get_live_tables(job.books()))
        return positions.select(lit(stage).alias("stage"), "*")

    before_daily = get_positions("before")
    job.run(as_of)
    after_daily = get_positions("after_daily")
    job.run(month_end)
    return before_daily.unionByName(after_daily).unionByName(
        get_positions("after_month_end")
    )


def settled_history_archive(
    spark: SparkSession, source: Source, months: Period = PAST_MONTHS
) -> DataFrame:
    """Return each transaction's archive month after closing past months and reloading the feed."""
    tables = open_tables(spark, source)
    store_dir = new_scratch_dir(spark, "books")
    for month in months.month_starts():
        close_month(Books.open(spark, tables, store_dir), month)
    Books.open(spark, tables, store_dir).load_feed()

    transactions = transactions_with_archive_month(Books.open(spark, tables, store_dir))
    columns = "txn_id", "archive_month", "card_id", "amount_cents", "lodgement_nr"
    cardless_txns = transactions.where(isnull("card_id")).select(
        *columns, lit(False).alias("is_break")
    )
    return (
        card_history(transactions)
        .select(*cardless_txns.columns)
        .unionByName(cardless_txns)
    )


def run_guard(spark: SparkSession, source: Source) -> DataFrame:
    """Return whether the once-per-day guard admitted or refused each logged run."""
    return runs.audit_daily_run_guard(open_tables(spark, source).run_log)


def ingest_new_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Load the feed and return all stored transactions, with new rows flagged."""
    books = Books.trial(spark, source)
    existing_txns = books.tables.transactions
    new_txns = books.load_feed()
    return existing_txns.withColumn("is_new", lit(False)).unionByName(
        new_txns.withColumn("is_new", lit(True))
    )


def settle_transactions(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Settle the loaded transactions and return the ledger entries written."""
    books = Books.trial(spark, source)
    entries = settle(books, Terms.check(books.tables), as_of)
    books.store.commit()
    return entries


def stamp_transactions(
    spark: SparkSession, source: Source, day: date = TODAY
) -> DataFrame:
    """Apply the day's payouts and return each transaction's stored lodgement number."""
    books = Books.trial(spark, source)
    books.stamp(books.store.append(PAYOUTS, _preview_payouts(books, day)))
    books.store.commit()
    unchanged_txns = books.tables.transactions.where(is_settled()).unionByName(
        books.unsettled()
    )
    return (
        unchanged_txns.withColumn("newly_stamped", lit(False))
        .unionByName(books.store.read(SETTLED).withColumn("newly_stamped", lit(True)))
        .select("txn_id", "lodgement_nr", "newly_stamped")
    )


def orphan_stamp_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Release and return the transactions whose lodgement number has no matching credit."""
    return release_orphans(Books.trial(spark, source))


def unsettled_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transactions pending settlement."""
    return Books.trial(spark, source).unsettled()


def minimum_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payout threshold in effect on each transaction download date."""
    tables = open_tables(spark, source)
    days = tables.transactions.select(
        truncate_to_date("download_ts").alias("business_date")
    )
    threshold = payout_threshold(
        col("business_date"), read_minimum_cents(tables.reference_values)
    )
    return days.dropna().distinct().withColumn("minimum_cents", threshold)


def merchant_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each merchant's unsettled total and whether it is payable outside month end."""
    tables = open_tables(spark, source)
    above_minimum = col("total_cents") > read_minimum_cents(tables.reference_values)
    return (
        payouts.merchant_totals(tables.transactions, tables.terminals, tables.merchants)
        .withColumns(
            {
                "above_minimum": above_minimum,
                "payable": above_minimum & has_sound_account(),
            }
        )
        .drop("bsb", "account_nr")
    )


def payable_merchants(
    spark: SparkSession, source: Source, day: date = TODAY
) -> DataFrame:
    """Return the merchants payable on `day`, with their bank details."""
    tables = open_tables(spark, source)
    totals = payouts.merchant_totals(
        tables.transactions, tables.terminals, tables.merchants
    )
    payouts_df = payouts.with_outcome(
        totals, day, read_minimum_cents(tables.reference_values)
    )
    return payouts_df.where(payouts.is_paid()).select(*totals.columns)


def payable_count(spark: SparkSession, source: Source, day: date = TODAY) -> DataFrame:
    """Count the merchants payable on `day`; 0 means no bank file would be produced."""
    return payable_merchants(spark, source, day).agg(count("*").alias("merchant_count"))


def lodgement_numbers(
    spark: SparkSession, source: Source, day: date = TODAY
) -> DataFrame:
    """Preview each merchant's outcome and lodgement number for a settlement on `day`."""
    return _preview_payouts(Books.trial(spark, source), day).drop("piece", "batch")


def settlement_ledger(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Preview a settlement's ledger entries without posting them."""
    books = Books.trial(spark, source)
    payouts_df = materialize(_preview_payouts(books, as_of.date()))
    return ledger.build_settlement_entries(payouts_df, _load_payer(books), as_of)


def ledger_credits(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Preview the merchant credits that a settlement would post."""
    books = Books.trial(spark, source)
    return ledger.build_credit_entries(
        _preview_payouts(books, as_of.date()), _load_payer(books), as_of
    )


def organisation_debit(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Preview the debit that the payer must fund for the next settlement."""
    books = Books.trial(spark, source)
    return ledger.build_debit_entries(
        _preview_payouts(books, as_of.date()), _load_payer(books), as_of
    )


def control_totals(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the expected record count and control totals for the next settlement."""
    return settlement_ledger(spark, source, as_of).agg(*ledger.control_totals())


def _build_dry_run_job(spark: SparkSession, source: Source) -> DailySettlement:
    store_dir = new_scratch_dir(spark, "books")
    return DailySettlement(
        spark, source, store_dir, FILE_TAG, folder=f"{store_dir}/documents"
    )


def _compute_merchant_positions(spark: SparkSession, tables: Tables) -> DataFrame:
    unpaid_totals = merchant_totals(spark, tables).selectExpr(
        "merchant_id",
        "txn_count AS unpaid_count",
        "total_cents AS unpaid_cents",
        "payable",
    )
    stamped_totals = sum_by_merchant(
        tables.transactions.where(is_settled()),
        tables.terminals,
        stamped_cents=total("amount_cents"),
    )
    credits_by_merchant = tables.ledger.where(is_credit()).groupBy("merchant_id")
    return (
        tables.merchants.select("merchant_id")
        .join(unpaid_totals, "merchant_id", "left")
        .join(stamped_totals, "merchant_id", "left")
        .join(
            credits_by_merchant.agg(total("amount_cents").alias("credited_cents")),
            "merchant_id",
            "left",
        )
        .fillna(0)
        .fillna(False)
    )


def _preview_payouts(books: Books, day: date) -> DataFrame:
    return decide_payouts(books, day, read_minimum_cents(books.tables.reference_values))


def _load_payer(books: Books) -> Payer:
    return read_payer(books.tables.organisations, Settings(books.tables.parameters))

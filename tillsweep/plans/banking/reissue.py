"""Republish past bank files from the ledger, withholding days that fail validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    some,
    when,
)

from tillsweep.functions.accounts import has_sound_account
from tillsweep.functions.rules import CREDIT_CODE, DEBIT_CODE
from tillsweep.functions.text import is_digits
from tillsweep.functions.times import truncate_to_date
from tillsweep.plans.banking.layout import DETAIL, FOOTER
from tillsweep.plans.banking.publishing import Dispatch, deliver
from tillsweep.plans.banking.records import parse_payment_records
from tillsweep.plans.settlement.books import Books
from tillsweep.plans.settlement.ledger import control_totals, with_batch_no
from tillsweep.plans.settlement.payouts import LODGEMENT_DIGITS
from tillsweep.sources.documents import read_documents
from tillsweep.sources.store import Table

UNFIT_ENTRIES = "unfit_entries"
UNBALANCED = "unbalanced"

# Validation results per ledger day from the last reissue. Withheld days have a `withheld_reason`.
REISSUE_DAYS = Table(
    "reissue_days",
    {
        "business_date": "date",
        "record_count": "bigint",
        "unfit_count": "bigint",
        "net_cents": "bigint",
        "file_count": "bigint",
        "withheld_reason": "string",
    },
)


def fits_detail_record() -> Column:
    return coalesce(
        has_sound_account()
        & col("tran_code").isin(CREDIT_CODE, DEBIT_CODE)
        & col("amount_cents").between(0, DETAIL.largest("amount_cents"))
        & is_digits(col("lodgement_nr"), LODGEMENT_DIGITS, LODGEMENT_DIGITS),
        lit(False),
    )


def validate_ledger_days(ledger: DataFrame, by_batch: bool = False) -> DataFrame:
    """Return each ledger day's control totals and the first reason, if any, to withhold its files.

    With `by_batch`, the balance and file size checks apply to each batch instead of the whole day.
    """
    dated_entries = ledger.where(isnotnull("created_ts"))
    batched = (
        with_batch_no(dated_entries)
        if by_batch
        else dated_entries.withColumn("batch_no", lit(1))
    )
    file_totals = batched.groupBy(
        truncate_to_date("created_ts").alias("business_date"), "batch_no"
    ).agg(*control_totals(), count_if(~fits_detail_record()).alias("unfit_count"))
    reason = (
        when(F.max("unfit_count") > 0, UNFIT_ENTRIES)
        .when(some(col("net_cents") != 0), UNBALANCED)
        .when(F.max("credit_cents") > FOOTER.largest("credit_cents"), "total_too_large")
        .when(
            F.max("record_count") > FOOTER.largest("record_count"), "too_many_entries"
        )
    )
    return file_totals.groupBy("business_date").agg(
        *(F.sum(name).alias(name) for name in file_totals.columns[2:]),
        count("*").alias("file_count"),
        reason.alias("withheld_reason"),
    )


def get_withheld_days(books: Books) -> DataFrame:
    """Return the days withheld by the last reissue, with their reasons."""
    return books.store.read(REISSUE_DAYS).where(isnotnull("withheld_reason"))


def reissue_bank_files(
    books: Books, dispatch: Dispatch, by_batch: bool = False
) -> DataFrame:
    """Publish each valid day as one file, or one per batch, and return the records read back.

    A day's previous files are superseded only after the new ones are in place, so an interruption
    loses no payments, and the next job removes any duplicates. Files are withdrawn for days that
    are now unbalanced or have invalid entries. A day that only exceeds the size limits keeps its
    existing files. Published summaries are updated to match.
    """
    store, ledger = books.store, books.ledger()
    deliver(books)
    store.clear(REISSUE_DAYS)
    validated_days = store.append(REISSUE_DAYS, validate_ledger_days(ledger, by_batch))
    day = col("business_date")
    reason = col("withheld_reason")
    affected_days = validated_days.where(
        reason.isNull() | reason.isin(UNFIT_ENTRIES, UNBALANCED)
    )
    entries = ledger.join(
        validated_days.where(reason.isNull()),
        truncate_to_date("created_ts") == day,
        "left_semi",
    )
    days = [row.business_date for row in affected_days.select(day).collect()]
    dispatch.queue_anew(books, entries, days, by_batch)
    dispatch.renew_summaries(books, days)
    store.commit()
    return parse_payment_records(read_documents(store.spark, deliver(books)))

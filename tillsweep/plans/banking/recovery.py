"""Recover past days whose run crashed after booking the credits but before booking the debit.

Credits are first reconciled against their settled transactions. A day's debit, bank file and new
summary are written, in one commit, only if all its credits reconcile and it fits in a bank file.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_format,
    every,
    lit,
    when,
)

from tillsweep.functions.nulls import all_not_null, total
from tillsweep.functions.rules import is_credit
from tillsweep.functions.times import truncate_to_date
from tillsweep.operators.calendar import Period
from tillsweep.operators.joins import lookup_join
from tillsweep.plans.accounting.controls import (
    classify_payment,
    aggregate_payment_sides,
)
from tillsweep.plans.banking.bank_file import FILE_LIMITS
from tillsweep.plans.banking.layout import FILE_PREFIX
from tillsweep.plans.banking.publishing import Dispatch, deliver
from tillsweep.plans.banking.reissue import fits_detail_record
from tillsweep.plans.banking.summary import queue_summaries
from tillsweep.plans.settlement import payouts
from tillsweep.plans.settlement.books import LEDGER, Books
from tillsweep.plans.settlement.ledger import build_payer_debits
from tillsweep.sources.documents import parse_file_date, read_documents
from tillsweep.sources.scratch import materialize

UNRECONCILED = "unreconciled"
UNFIT = "unfit"
COMPLETED = "completed"


def recover_crashed_days(books: Books, dispatch: Dispatch) -> DataFrame:
    """Run recovery and return one outcome row per crashed day. Reruns skip completed days."""
    deliver(books)
    crashed_days = materialize(assess_crashed_days(books))
    recoverable = crashed_days.where(col("outcome") == COMPLETED)
    dates = recoverable.agg(collect_set("business_date")).first()[0]
    paths = _complete_crashed_days(books, dispatch, recoverable, dates) if dates else []

    published = read_documents(books.store.spark, paths)
    line_counts = published.groupBy(
        parse_file_date(FILE_PREFIX).alias("business_date")
    ).count()
    return crashed_days.join(line_counts, "business_date", "left").select(
        *("business_date", "credit_count", "credit_cents", "outcome"),
        col("lodgement_nr").alias("debit_lodgement_nr"),
        col("count").alias("file_lines"),
    )


def assess_crashed_days(books: Books) -> DataFrame:
    """Return credit-only days with their outcome and the debit's timestamp and lodgement number."""
    ledger = books.ledger()
    dated_entries = ledger.where(all_not_null("created_ts")).withColumn(
        "business_date", truncate_to_date("created_ts")
    )
    crashed_days = materialize(
        dated_entries.groupBy("business_date")
        .agg(
            every(is_credit()).alias("only_credits"),
            every(fits_detail_record()).alias("all_fit"),
            count("*").alias("credit_count"),
            total("amount_cents").alias("credit_cents"),
            F.max("created_ts").alias("created_ts"),
        )
        .where("only_credits")
        .withColumn("date_digits", date_format("business_date", "yyyyMMdd"))
    )
    credits = lookup_join(dated_entries, crashed_days, "business_date", "left_semi")
    lodgements = materialize(credits.select("business_date", "lodgement_nr").distinct())
    reconciled = aggregate_payment_sides(ledger, books.settled()).where(
        classify_payment() == "ok"
    )
    unreconciled_counts = (
        lodgements.join(reconciled, "lodgement_nr", "left_anti")
        .groupBy("business_date")
        .count()
    )

    next_counter = coalesce("last_counter", lit(0)) + 1
    fits_bank_file = (
        col("all_fit")
        & (col("credit_count") <= FILE_LIMITS.credits)
        & (col("credit_cents") <= FILE_LIMITS.cents)
        & (next_counter < 10**payouts.COUNTER_DIGITS)
    )
    outcome = (
        when(all_not_null("count"), UNRECONCILED)
        .when(fits_bank_file, COMPLETED)
        .otherwise(UNFIT)
    )
    debit_lodgement_nr = when(
        outcome == COMPLETED,
        payouts.lodgement_number(col("business_date"), next_counter),
    )
    return (
        crashed_days.join(unreconciled_counts, "business_date", "left")
        .join(
            payouts.get_last_counters_by_day(ledger, books.ever_stamped()),
            "date_digits",
            "left",
        )
        .select(
            *("business_date", "credit_count", "credit_cents", "created_ts"),
            outcome.alias("outcome"),
            debit_lodgement_nr.alias("lodgement_nr"),
        )
    )


def _complete_crashed_days(
    books: Books, dispatch: Dispatch, recoverable: DataFrame, dates: list[date]
) -> list[str]:
    totals = recoverable.withColumnRenamed("credit_cents", "amount_cents")
    books.store.append(LEDGER, build_payer_debits(totals, dispatch.envelope.payer))
    books.forget_counter()

    period = Period(min(dates), max(dates))
    entries = books.ledger().where(
        period.covers("created_ts") & truncate_to_date("created_ts").isin(dates)
    )
    dispatch.queue_anew(books, entries, dates)
    queue_summaries(books, dates, dispatch.tag, dispatch.folder)
    dispatch.renew_summaries(books, dates)
    books.store.commit()
    return deliver(books)

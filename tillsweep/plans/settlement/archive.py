"""Month-end close: move paid and reconciled transactions from the live table to an archive.

A payment belongs to the month its credit was booked in, regardless of its transaction dates, so
its rows are always archived together. Unpaid and disputed transactions stay in the live table so
they can be repaired. Ingestion, numbering and analytics still read both live and archived data.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillsweep.functions.rules import is_credit
from tillsweep.operators.calendar import Period
from tillsweep.plans.accounting.controls import (
    classify_payment,
    aggregate_payment_sides,
)
from tillsweep.plans.settlement.books import Books
from tillsweep.sources.scratch import materialize_with_metrics


def close_month(books: Books, month: date) -> DataFrame:
    """Archive the date's month; return payment counts, transaction counts and totals by `finding`.

    Payments marked `ok` are archived; other findings give the reason a payment was not. The
    archive and live table are updated in one commit, so an interrupted close is safe to retry. A
    rerun moves only transactions paid since the last run, and writes nothing if there are none.
    """
    period = Period.month_of(month)
    should_archive = (col("finding") == "ok") & ~col("is_archived")
    payments, metrics = materialize_with_metrics(
        _reconcile_month_payments(books, period), moving=count_if(should_archive)
    )
    if metrics["moving"]:
        books.move_to_archive(
            payments.where(should_archive).select("lodgement_nr"), period.first
        )
        books.store.commit()
    return payments.groupBy("finding").agg(
        count("*").alias("payment_count"),
        *(
            F.sum(name).alias(name)
            for name in ("txn_count", "txn_cents", "credit_cents")
        ),
    )


def transactions_with_archive_month(books: Books) -> DataFrame:
    """Return all transactions with their `archive_month`, which is null for live rows."""
    return books.archived().unionByName(
        books.live_transactions(), allowMissingColumns=True
    )


def _reconcile_month_payments(books: Books, period: Period) -> DataFrame:
    """Reconcile each lodgement number credited in a month, skipping other months' archives."""
    ledger = books.ledger()
    month_credits = ledger.where(is_credit() & period.covers("created_ts"))
    archived = books.archived(period.first).drop("archive_month")
    archived_lodgements = archived.groupBy("lodgement_nr").agg(
        lit(True).alias("is_archived")
    )
    return (
        aggregate_payment_sides(ledger, books.live_transactions().unionByName(archived))
        .join(month_credits, "lodgement_nr", "left_semi")
        .join(archived_lodgements, "lodgement_nr", "left")
        .withColumn("finding", classify_payment())
        .fillna(False)
    )

"""Pay merchants after each micro-batch of incoming transactions.

Running totals identify the merchants a batch has made payable, and only their transactions are
settled and moved. The payments and all their bank files are committed atomically with the batch
ID, so a replayed batch never pays or publishes anything twice.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tillsweep.functions.nulls import total
from tillsweep.functions.rules import is_credit, is_settled
from tillsweep.operators.joins import lookup_join, sum_by_merchant
from tillsweep.operators.upserts import merge_totals, in_batch_range
from tillsweep.plans.banking.bank_file import FILE_LIMITS
from tillsweep.plans.banking.publishing import Dispatch, deliver, pay_and_publish
from tillsweep.plans.feed.verdicts import classify_feed_rows
from tillsweep.plans.settlement.books import CARRIED_FORWARD, LEDGER, Books
from tillsweep.plans.settlement.payouts import is_paid, with_outcome
from tillsweep.plans.settlement.settle import Terms, settle
from tillsweep.sources.schemas import TRANSACTIONS
from tillsweep.sources.scratch import materialize
from tillsweep.sources.store import Store, Table
from tillsweep.sources.tables import Tables
from tillsweep.streaming.runner import AVAILABLE_NOW, Pace, start_file_stream

# Running total of unsettled transactions per merchant.
OWED = Table(
    "owed", {"merchant_id": "bigint", "total_cents": "bigint"}, key=("merchant_id",)
)


def start(
    tables: Tables,
    transactions_dir: str,
    store_dir: str,
    terms: Terms,
    dispatch: Dispatch,
    clock: Callable[[], datetime],
    trigger: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that settles unpaid transactions in `transactions_dir` as of `clock()`."""
    initial_books = Books(tables, Store(tables.spark, store_dir))
    deliver(initial_books)
    if not initial_books.store.has(CARRIED_FORWARD):
        # All unpaid transactions arrive through the stream, so start with an empty backlog.
        initial_books.store.clear(CARRIED_FORWARD)
    # Rebuild the totals: since the last start, a sweep may have made payments and terminal
    # ownership may have changed.
    initial_books.store.clear(OWED)
    _update_owed_totals(initial_books, initial_books.unsettled())
    initial_books.store.commit()

    def process_batch(store: Store, batch: DataFrame) -> None:
        _settle_batch(
            Books(tables, store),
            batch,
            terms,
            _with_splitting_enabled(dispatch),
            clock(),
        )

    return start_file_stream(
        tables.spark,
        {transactions_dir: TRANSACTIONS},
        store_dir,
        "settlement",
        process_batch,
        trigger,
    )


def run_month_end_sweep(
    books: Books, terms: Terms, dispatch: Dispatch, as_of: datetime
) -> None:
    """Settle carried-forward transactions, which are due at month end even if no batch arrives."""
    if books.store.has(CARRIED_FORWARD):
        pay_and_publish(books, terms, _with_splitting_enabled(dispatch), as_of)


def compute_merchant_positions(books: Books) -> DataFrame:
    """Return each merchant's earnings from streamed transactions, with amounts paid and held."""
    earnings_df = sum_by_merchant(
        books.stored_transactions(),
        books.tables.owners,
        txn_count=count("*"),
        owed_cents=total("amount_cents"),
        held_cents=total("amount_cents", ~is_settled()),
    )
    payments_df = (
        books.store.read(LEDGER)
        .where(is_credit())
        .groupBy("merchant_id")
        .agg(
            count("*").alias("payment_count"), total("amount_cents").alias("paid_cents")
        )
    )
    metric_columns = (
        "txn_count",
        "owed_cents",
        "payment_count",
        "paid_cents",
        "held_cents",
    )
    return (
        earnings_df.join(payments_df, "merchant_id", "left")
        .select("merchant_id", *metric_columns)
        .fillna(0)
    )


def _settle_batch(
    books: Books, batch: DataFrame, terms: Terms, dispatch: Dispatch, as_of: datetime
) -> None:
    store, tables = books.store, books.tables
    unpaid_df = batch.where(~is_settled())
    already_settled_df = books.settled().where(in_batch_range(unpaid_df, "txn_id"))
    _update_owed_totals(
        books, books.load(classify_feed_rows(unpaid_df, already_settled_df))
    )

    owed_df = store.read(OWED).join(tables.merchants, "merchant_id")
    payable_merchants_df = materialize(
        with_outcome(owed_df, as_of.date(), terms.minimum_cents).where(is_paid())
    )
    if payable_merchants_df.isEmpty():
        return
    terminals_df = materialize(
        lookup_join(tables.terminals, payable_merchants_df, "merchant_id", "left_semi")
    )
    payable_txns_df = materialize(
        lookup_join(books.unsettled(), terminals_df, "terminal_id", "left_semi")
    )
    ledger_entries_df = settle(
        books, terms, as_of, dispatch.limits, FILE_LIMITS, payable_txns_df
    )
    store.upsert(OWED, payable_merchants_df, delete_if=lit(True))
    dispatch.queue(books, ledger_entries_df, as_of.date())
    dispatch.renew_summaries(books, [as_of.date()])


def _update_owed_totals(books: Books, transactions_df: DataFrame) -> None:
    increments_df = sum_by_merchant(
        transactions_df, books.tables.owners, total_cents=total("amount_cents")
    )
    totals_df = merge_totals(
        books.store.read(OWED), increments_df, OWED.key, ["total_cents"]
    )
    books.store.upsert(OWED, totals_df)


def _with_splitting_enabled(dispatch: Dispatch) -> Dispatch:
    """Enable bank file splitting, as a batch over the file limits would block the stream forever."""
    return replace(dispatch, limits=dispatch.limits or FILE_LIMITS)

"""Run one settlement: compute payouts, post ledger entries and stamp the settled transactions."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from tillsweep.errors import InputError, SettlementError
from tillsweep.operators.parallel import run_in_parallel
from tillsweep.plans.settlement import payouts
from tillsweep.plans.settlement.books import LEDGER, PAYOUTS, Books
from tillsweep.plans.settlement.ledger import require_balanced, build_settlement_entries
from tillsweep.plans.settlement.oversize import split_oversize_payouts
from tillsweep.plans.settlement.payouts import BatchLimits
from tillsweep.sources.settings import Payer, Settings, read_minimum_cents, read_payer
from tillsweep.sources.tables import Tables


@dataclass(frozen=True)
class Terms:
    """Settlement configuration that must be validated before any payment is made."""

    settings: Settings
    payer: Payer
    minimum_cents: int

    @classmethod
    def check(cls, tables: Tables) -> Self:
        """Load the terms. Fails on a missing setting, a malformed table or a duplicate ID."""

        def load_settings_and_payer() -> tuple[Settings, Payer]:
            settings = Settings(tables.parameters)
            return settings, read_payer(tables.organisations, settings)

        (settings, payer), minimum_cents, *_ = run_in_parallel(
            tables.spark,
            load_settings_and_payer,
            lambda: read_minimum_cents(tables.reference_values),
            lambda: _require_unique_payees(tables.terminals, tables.merchants),
            lambda: (tables.transactions, tables.ledger),
        )
        return cls(settings, payer, minimum_cents)


def decide_payouts(books: Books, day: date, minimum_cents: int) -> DataFrame:
    """Return the outcome per merchant with unsettled transactions, and its lodgement number if paid."""
    payouts_df = _compute_outcomes(books.unsettled(), books.tables, day, minimum_cents)
    last_counter = payouts.last_counter(books.ledger(), books.ever_stamped(), day)
    ordered_payouts = payouts.order_by_merchant(payouts_df, books.tables.merchants)
    return payouts.with_lodgement_numbers(ordered_payouts, day, last_counter, None)


def settle(
    books: Books,
    terms: Terms,
    as_of: datetime,
    limits: BatchLimits | None = None,
    capacity: BatchLimits | None = None,
    candidate_txns: DataFrame | None = None,
) -> DataFrame:
    """Settle the unsettled transactions and return the new ledger entries.

    Entries and stamps both derive from the persisted payouts, which keeps them consistent, and
    they become visible atomically when the caller commits the store. `limits` splits the payments
    into batches, and a batch over `capacity` fails before anything is stamped. Streaming callers
    pass `candidate_txns` to avoid scanning history; it must contain all unsettled transactions of
    the merchants to consider.
    """
    spark = books.store.spark
    tables = books.tables
    day = as_of.date()
    unsettled = books.unsettled() if candidate_txns is None else candidate_txns
    payouts_df, txn_pieces = (
        _compute_outcomes(unsettled, tables, day, terms.minimum_cents),
        None,
    )
    if limits:
        payouts_df, txn_pieces = split_oversize_payouts(
            payouts_df, unsettled, tables.terminals, limits.cents
        )

    def resolve_last_counter() -> int:
        if (
            candidate_txns is not None
            and (saved_counter := books.noted_counter(day)) is not None
        ):
            return saved_counter
        return payouts.last_counter(books.ledger(), books.ever_stamped(), day)

    ordered_payouts, last_counter = run_in_parallel(
        spark,
        lambda: payouts.order_by_merchant(payouts_df, tables.merchants),
        resolve_last_counter,
    )
    numbered_payouts = payouts.with_lodgement_numbers(
        ordered_payouts, day, last_counter, limits
    )
    stored_payouts = books.store.append(PAYOUTS, numbered_payouts)

    def validate_and_stamp() -> int | None:
        last_debit_counter = _validate_batch_capacity(stored_payouts, capacity)
        books.stamp(stored_payouts, txn_pieces, candidate_txns)
        return last_debit_counter

    def post_ledger_entries() -> DataFrame:
        entries = books.store.append(
            LEDGER, build_settlement_entries(stored_payouts, terms.payer, as_of)
        )
        require_balanced(entries)
        return entries

    last_debit_counter, entries = run_in_parallel(
        spark, validate_and_stamp, post_ledger_entries
    )
    books.note_counter(day, last_debit_counter or last_counter)
    return entries


def _compute_outcomes(
    unsettled: DataFrame, tables: Tables, day: date, minimum_cents: int
) -> DataFrame:
    totals = payouts.merchant_totals(unsettled, tables.terminals, tables.merchants)
    return payouts.with_single_piece(payouts.with_outcome(totals, day, minimum_cents))


def _validate_batch_capacity(
    payouts_df: DataFrame, capacity: BatchLimits | None
) -> int | None:
    """Raise if a batch exceeds `capacity`. Return the last debit's counter, or None if no debit."""
    max_credits, max_cents, last_debit_counter = (
        payouts_df.where(payouts.is_paid())
        .groupBy("batch")
        .agg(
            count("*").alias("credits"),
            F.sum("total_cents").alias("cents"),
            F.max(payouts.lodgement_counter()).alias("last"),
        )
        .agg(F.max("credits"), F.max("cents"), F.max("last") + 1)
        .first()
    )
    if (
        capacity
        and max_credits
        and (max_credits > capacity.credits or max_cents > capacity.cents)
    ):
        raise SettlementError(
            f"{max_credits} credits of {max_cents} cents overflow a bank file"
        )
    return last_debit_counter


def _require_unique_payees(terminals: DataFrame, merchants: DataFrame) -> None:
    terminal_ids = terminals.select(concat(lit("terminal "), "terminal_id").alias("id"))
    merchant_ids = merchants.select(concat(lit("merchant "), "merchant_id").alias("id"))
    id_counts = terminal_ids.unionByName(merchant_ids).dropna().groupBy("id").count()
    duplicate = id_counts.where(col("count") > 1).first()
    if duplicate:
        raise InputError(
            f"{duplicate.id} is listed more than once and would be paid twice"
        )

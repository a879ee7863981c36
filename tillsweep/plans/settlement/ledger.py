"""Build settlement ledger entries: one credit per paid merchant and one debit per batch."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillsweep.errors import SettlementError
from tillsweep.functions.nulls import total
from tillsweep.functions.rules import CREDIT_CODE, DEBIT_CODE, is_credit
from tillsweep.functions.times import truncate_to_date, timestamp_ntz_literal
from tillsweep.operators.ordered import OrderedGroups, running_sum
from tillsweep.plans.settlement.payouts import (
    TITLE_WIDTH,
    is_paid,
    lodgement_counter,
    lodgement_number,
)
from tillsweep.sources import schemas
from tillsweep.sources.settings import Payer

# The bank's record type for payments, and its credit and debit flags.
DETAIL_RECORD_TYPE = 1
BANK_FLAGS = {CREDIT_CODE: " F ", DEBIT_CODE: " N "}


def build_credit_entries(
    payouts: DataFrame, payer: Payer, as_of: datetime
) -> DataFrame:
    paid = payouts.where(is_paid()).withColumnRenamed("total_cents", "amount_cents")
    return _to_ledger_entries(
        paid.withColumn("created_ts", timestamp_ntz_literal(as_of)), CREDIT_CODE, payer
    )


def build_debit_entries(payouts: DataFrame, payer: Payer, as_of: datetime) -> DataFrame:
    """Build one payer debit per batch, numbered directly after the batch's last credit."""
    batch_totals = (
        payouts.where(is_paid())
        .groupBy("batch")
        .agg(
            F.sum("total_cents").alias("amount_cents"),
            F.max(lodgement_counter()).alias("last"),
        )
    )
    lodgement_nr = lodgement_number(as_of.date(), col("last") + 1)
    numbered_totals = batch_totals.withColumns(
        {"lodgement_nr": lodgement_nr, "created_ts": timestamp_ntz_literal(as_of)}
    )
    return build_payer_debits(numbered_totals, payer)


def build_payer_debits(totals: DataFrame, payer: Payer) -> DataFrame:
    """Build a payer debit for each (amount_cents, lodgement_nr, created_ts) row."""
    debits = totals.withColumns(
        {
            "merchant_id": lit(payer.org_id),
            "bsb": lit(payer.bsb),
            "account_nr": lit(payer.account_nr),
            "title": lit(payer.title and payer.title[:TITLE_WIDTH]),
        }
    )
    return _to_ledger_entries(debits, DEBIT_CODE, payer)


def build_settlement_entries(
    payouts: DataFrame, payer: Payer, as_of: datetime
) -> DataFrame:
    return build_credit_entries(payouts, payer, as_of).unionByName(
        build_debit_entries(payouts, payer, as_of)
    )


def with_batch_no(entries: DataFrame) -> DataFrame:
    """Add `batch_no`, starting at 1 each day. In lodgement order, each debit ends a batch."""
    batch_no = col("debits_so_far") + is_credit().cast("int")
    return (
        OrderedGroups.of(
            entries.withColumn("day", truncate_to_date("created_ts")),
            ["day"],
            ["lodgement_nr"],
        )
        .measure(debits_so_far=running_sum((~is_credit()).cast("int")))
        .rows.select(*entries.columns, batch_no.alias("batch_no"))
    )


@cache
def control_totals(over: WindowSpec | None = None) -> tuple[Column, ...]:
    """Return the aggregates used to reconcile ledger entries, for a group or over a window."""
    credit_total, debit_total = (
        total("amount_cents", condition, over)
        for condition in (is_credit(), ~is_credit())
    )
    return (
        (count("*").over(over) if over else count("*")).alias("record_count"),
        credit_total.alias("credit_cents"),
        debit_total.alias("debit_cents"),
        (credit_total - debit_total).alias("net_cents"),
    )


def require_balanced(entries: DataFrame) -> None:
    totals = entries.agg(*control_totals()).first()
    if totals.net_cents:
        raise SettlementError(
            f"credits of {totals.credit_cents} cents do not equal debits of {totals.debit_cents}"
        )


def _to_ledger_entries(df: DataFrame, tran_code: int, payer: Payer) -> DataFrame:
    entries = df.withColumns(
        {
            "record_type": lit(DETAIL_RECORD_TYPE),
            "tran_code": lit(tran_code),
            "bank_flag": lit(BANK_FLAGS[tran_code]),
            "trace": lit(payer.trace),
            "remitter": lit(payer.remitter),
            "gst": lit(payer.gst),
        }
    )
    return schemas.conform_to_schema(entries, schemas.LEDGER)

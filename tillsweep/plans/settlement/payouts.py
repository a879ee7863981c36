"""Compute merchant totals, determine payout outcomes and assign lodgement numbers."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_format,
    left,
    lit,
    right,
    substring,
    when,
)

from tillsweep.functions.accounts import has_sound_account
from tillsweep.functions.money import integer_divide
from tillsweep.functions.nulls import total
from tillsweep.functions.rules import is_settled, payout_threshold
from tillsweep.functions.text import is_digits, zero_pad
from tillsweep.operators.joins import sum_by_merchant
from tillsweep.operators.ordered import OrderedGroups, group_sum, running_sum

TITLE_WIDTH = 32
COUNTER_DIGITS = 7
LODGEMENT_DIGITS = len("yyyyMMdd") + COUNTER_DIGITS

NOT_POSITIVE = "not_positive"
BELOW_MINIMUM = "below_minimum"
BAD_ACCOUNT = "bad_account"
SWEPT = "swept"
PAID = "paid"


@dataclass(frozen=True)
class BatchLimits:
    """Maximum credit count and total cents per batch (one debit, and so one bank file)."""

    credits: int
    cents: int


def merchant_totals(
    transactions: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate unsettled transactions by merchant and add each merchant's title and bank details.

    Includes every unstamped transaction, regardless of date, status or error code.
    """
    unsettled_totals = sum_by_merchant(
        transactions.where(~is_settled()),
        terminals,
        txn_count=count("*"),
        total_cents=total("amount_cents"),
    )
    title = substring("merchant_name", 1, TITLE_WIDTH).alias("title")
    return unsettled_totals.join(merchants, "merchant_id").select(
        "merchant_id", title, "bsb", "account_nr", "txn_count", "total_cents"
    )


def with_outcome(totals: DataFrame, day: date, minimum_cents: int) -> DataFrame:
    """Add `business_date` and the payout `outcome` to each merchant total.

    Only totals strictly above the day's minimum are paid; the rest are deferred. A total that is
    paid only because the minimum is waived at month end is marked as swept.
    """
    total_cents = col("total_cents")
    outcome = (
        when(total_cents <= 0, NOT_POSITIVE)
        .when(total_cents <= payout_threshold(lit(day), minimum_cents), BELOW_MINIMUM)
        .when(~has_sound_account(), BAD_ACCOUNT)
        .when(total_cents <= minimum_cents, SWEPT)
        .otherwise(PAID)
    )
    return totals.select(lit(day).alias("business_date"), "*", outcome.alias("outcome"))


def with_single_piece(totals: DataFrame) -> DataFrame:
    """Set `piece` to 0, marking each merchant's row as a single, unsplit payout."""
    return totals.withColumn("piece", lit(0).cast("long"))


def is_paid() -> Column:
    return col("outcome").isin(PAID, SWEPT)


def lodgement_number(day: date | Column, counter: Column) -> Column:
    """Concatenate the date and a zero-padded counter. Fails on overflow instead of wrapping."""
    padded_counter = zero_pad(counter, COUNTER_DIGITS, "lodgement counter")
    return concat(date_format(lit(day), "yyyyMMdd"), padded_counter)


def lodgement_counter() -> Column:
    return right("lodgement_nr", lit(COUNTER_DIGITS)).cast("long")


def get_last_counters_by_day(ledger: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return (date_digits, last_counter) for each day.

    Includes transaction stamps, because a crash can leave them without a ledger entry.
    """
    date_digits = left("lodgement_nr", lit(LODGEMENT_DIGITS - COUNTER_DIGITS))
    by_day = _get_used_lodgement_numbers(ledger, transactions).groupBy(
        date_digits.alias("date_digits")
    )
    return by_day.agg(F.max(lodgement_counter()).alias("last_counter"))


def last_counter(ledger: DataFrame, transactions: DataFrame, day: date) -> int:
    """Return the highest lodgement counter used for `day`, or 0 if there is none."""
    matches_day = col("lodgement_nr").startswith(f"{day:%Y%m%d}")
    used_numbers = _get_used_lodgement_numbers(
        ledger.where(matches_day), transactions.where(matches_day)
    )
    return used_numbers.agg(F.max(lodgement_counter())).first()[0] or 0


def order_by_merchant(payouts: DataFrame, merchants: DataFrame) -> OrderedGroups:
    """Order payouts by merchant ID and piece.

    Samples `merchants` instead of the payouts, as it is cheaper and has a similar key distribution.
    """
    return OrderedGroups.of(
        payouts, [], ["merchant_id", "piece"], spread_like=with_single_piece(merchants)
    )


def with_lodgement_numbers(
    ordered_payouts: OrderedGroups,
    day: date,
    last_counter: int,
    limits: BatchLimits | None,
) -> DataFrame:
    """Assign lodgement numbers to paid rows in order, from `last_counter` + 1; others get null.

    Also adds `batch`; without `limits` there is a single batch. The counter after each batch's
    last credit is reserved for its debit.
    """
    counted_payouts = ordered_payouts.measure(
        paid_so_far=running_sum(is_paid().cast("int"))
    )
    batched_payouts = (
        _assign_batches(counted_payouts, limits)
        if limits
        else counted_payouts.with_columns(batch=lit(0))
    )
    lodgement_nr = when(
        is_paid(),
        lodgement_number(day, last_counter + col("paid_so_far") + col("batch")),
    )
    return batched_payouts.rows.select(
        *ordered_payouts.rows.columns, lodgement_nr.alias("lodgement_nr"), "batch"
    )


def _get_used_lodgement_numbers(
    ledger: DataFrame, transactions: DataFrame
) -> DataFrame:
    lodgement_nr = col("lodgement_nr")
    used_numbers = ledger.select(lodgement_nr).unionByName(
        transactions.select(lodgement_nr)
    )
    return used_numbers.where(
        is_digits(lodgement_nr, LODGEMENT_DIGITS, LODGEMENT_DIGITS)
    )


def _assign_batches(
    counted_payouts: OrderedGroups, limits: BatchLimits
) -> OrderedGroups:
    """Assign payments to batches using running totals instead of filling batches sequentially.

    Payments are bucketed by the preceding total, with a bucket width of half the amount limit.
    Payments of at most that size that share a bucket stay within the limit, and any larger payment
    gets its own batch. A day within the limits is not split.
    """
    paid_cents = when(is_paid(), col("total_cents")).otherwise(0)
    half_limit = limits.cents // 2
    count_bucket = integer_divide(col("paid_so_far") - 1, limits.credits)
    amount_bucket = integer_divide(col("cents_so_far") - paid_cents, half_limit) + col(
        "large_so_far"
    )
    return counted_payouts.measure(
        cents_so_far=running_sum(paid_cents),
        large_so_far=running_sum((paid_cents > half_limit).cast("int")),
        day_cents=group_sum(paid_cents),
    ).with_columns(
        batch=count_bucket
        + when(col("day_cents") > limits.cents, amount_bucket).otherwise(0)
    )

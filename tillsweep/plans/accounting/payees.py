"""Merchant bank account validation, change history and shared-account detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillsweep.functions.accounts import (
    account_validation_error,
    normalized_account,
    bsb_text,
    padded_account,
)
from tillsweep.functions.nulls import all_not_null, total
from tillsweep.functions.rules import is_credit, is_settled
from tillsweep.operators.components import assign_connected_groups
from tillsweep.operators.joins import lookup_join, sum_by_merchant
from tillsweep.operators.ordered import OrderedGroups, lead_struct, running_sum
from tillsweep.sources.scratch import materialize


def validate_bank_details(
    transactions: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Validate and format each merchant's bank details, and add its unsettled balance."""
    is_valid = col("problem").isNull()
    account_cols = "bsb_text", "account_text"
    validated_df = merchants.withColumn("problem", account_validation_error()).select(
        "merchant_id",
        "problem",
        when(is_valid, bsb_text()).alias("bsb_text"),
        when(is_valid, padded_account()).alias("account_text"),
    )
    shared_counts_df = (
        validated_df.where(is_valid)
        .groupBy(*account_cols)
        .agg((count("*") - 1).alias("shared_with"))
    )
    unsettled_df = transactions.where(~is_settled())
    balances_df = sum_by_merchant(
        unsettled_df, terminals, unsettled_cents=total("amount_cents")
    )
    return (
        lookup_join(validated_df, shared_counts_df, account_cols, "left")
        .join(balances_df, "merchant_id", "left")
        .fillna(0, "unsettled_cents")
    )


def build_account_history(ledger: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build the validity periods of each merchant's payout accounts, to audit redirected payments.

    Reverting to an earlier account starts a new period.
    """
    order_by = "created_ts", "bsb", "account_nr"
    account_keys = ["merchant_id", "bsb", "account_nr"]
    credits_df = ledger.where(is_credit() & all_not_null("merchant_id", *order_by))
    credit_totals_df = credits_df.groupBy("merchant_id", *order_by).agg(
        count("*").alias("rows"), total("amount_cents").alias("cents")
    )
    next_account_differs = (col("next.bsb") != col("bsb")) | (
        col("next.account_nr") != col("account_nr")
    )
    change_flag = when(next_account_differs, 1).otherwise(0)
    periods_df = (
        OrderedGroups.of(
            credit_totals_df, ["merchant_id"], order_by, spread_like=credits_df
        )
        .measure(next=lead_struct(*order_by))
        .measure(moves=running_sum(change_flag))
        .rows.withColumn("period_no", (col("moves") - change_flag + 1).cast("int"))
        .groupBy("merchant_id", "period_no", "bsb", "account_nr")
        .agg(
            F.min("created_ts").alias("valid_from"),
            F.max(when(next_account_differs, col("next.created_ts"))).alias("valid_to"),
            F.sum("rows").alias("payment_count"),
            F.sum("cents").alias("paid_cents"),
        )
    )
    current_accounts_df = merchants.select(*account_keys, lit(True).alias("is_on_file"))
    return lookup_join(periods_df, current_accounts_df, account_keys, "left").fillna(
        False
    )


def get_known_accounts(merchants: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return distinct (merchant_id, bsb, account) rows for current and ever-credited accounts."""
    columns = "merchant_id", "bsb", normalized_account().alias("account")
    return (
        merchants.select(*columns)
        .unionByName(ledger.where(is_credit()).select(*columns))
        .where(all_not_null("merchant_id", "bsb", "account"))
        .distinct()
    )


def group_merchants_by_account(merchants: DataFrame, ledger: DataFrame) -> DataFrame:
    """Group merchants under common control, linked directly or transitively by shared accounts."""
    ids_df = merchants.select("merchant_id")
    edges_df = materialize(
        lookup_join(get_known_accounts(merchants, ledger), ids_df, "merchant_id")
    )
    paid_df = (
        ledger.where(is_credit())
        .groupBy("merchant_id")
        .agg(total("amount_cents").alias("paid"))
    )
    members_df = materialize(
        ids_df.join(
            assign_connected_groups(edges_df, "merchant_id", ["bsb", "account"]),
            "merchant_id",
            "left",
        )
        .join(paid_df, "merchant_id", "left")
        .withColumn("group_id", coalesce("group_id", "merchant_id"))
    )
    group_totals_df = members_df.groupBy("group_id").agg(
        count("*").alias("group_size"), total("paid").alias("group_paid_cents")
    )
    return lookup_join(members_df.drop("paid"), group_totals_df, "group_id")

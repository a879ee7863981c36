"""Accounting queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsweep.operators.calendar import Period
from tillsweep.plans.accounting import (
    controls,
    payees,
    replay,
    statements,
    terms,
    treasury,
)
from tillsweep.plans.defaults import TO_MONTH_END, TODAY
from tillsweep.plans.settlement.payouts import merchant_totals
from tillsweep.sources.settings import Settings, read_minimum_cents, read_payer
from tillsweep.sources.tables import Source, open_tables


def daily_control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether the credits and debits of each ledger day balance."""
    return controls.daily_control_totals(open_tables(spark, source).ledger)


def ledger_stamp_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile ledger credits with settled transactions by lodgement number."""
    tables = open_tables(spark, source)
    totals_df = controls.aggregate_payment_sides(tables.ledger, tables.transactions)
    return totals_df.withColumn("finding", controls.classify_payment())


def settlement_position(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all transactions by download date and state: paid, payable, held or unmatched."""
    tables = open_tables(spark, source)
    minimum_cents = read_minimum_cents(tables.reference_values)
    return controls.settlement_position(
        tables.transactions, tables.terminals, tables.merchants, minimum_cents
    )


def run_calendar(
    spark: SparkSession, source: Source, period: Period = TO_MONTH_END
) -> DataFrame:
    """Summarize each day's payout threshold, runs, downloads and payments."""
    tables = open_tables(spark, source)
    minimum_cents = read_minimum_cents(tables.reference_values)
    return controls.run_calendar(
        tables.run_log, tables.transactions, tables.ledger, period, minimum_cents
    )


def error_code_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Quantify the exposure from transactions with error codes or amount/balance mismatches."""
    return controls.error_code_exposure(open_tables(spark, source).transactions)


def audit_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return a reproducible monetary-unit sample of the settled purchases."""
    return controls.monetary_unit_sample(open_tables(spark, source).transactions)


def remittance_advice(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each payment by terminal."""
    tables = open_tables(spark, source)
    return statements.remittance_advice(tables.transactions, tables.ledger)


def merchant_monthly_statement(
    spark: SparkSession, source: Source, period: Period = TO_MONTH_END
) -> DataFrame:
    """Return each merchant's opening balance, turnover, payments and closing balance by month."""
    tables = open_tables(spark, source)
    return statements.build_monthly_statements(
        tables.transactions, tables.terminals, tables.merchants, tables.ledger, period
    )


def held_balance_ageing(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Bucket each merchant's unsettled balance by age."""
    tables = open_tables(spark, source)
    return statements.balance_ageing(tables.transactions, tables.owners, today)


def settlement_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the delay in days between sale and payment for each merchant."""
    tables = open_tables(spark, source)
    return statements.settlement_delay(
        tables.transactions, tables.owners, tables.ledger
    )


def turnover_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up monthly turnover and distinct card counts from terminal level to scheme level."""
    tables = open_tables(spark, source)
    return statements.turnover_rollup(tables.transactions, tables.owners)


def payee_details_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each merchant's bank details and report the unsettled balance they could block."""
    tables = open_tables(spark, source)
    return payees.validate_bank_details(
        tables.transactions, tables.terminals, tables.merchants
    )


def payee_account_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each merchant's payout accounts with their validity periods."""
    tables = open_tables(spark, source)
    return payees.build_account_history(tables.ledger, tables.merchants)


def merchant_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group merchants that are linked by shared bank accounts."""
    tables = open_tables(spark, source)
    return payees.group_merchants_by_account(tables.merchants, tables.ledger)


def largest_daily_payouts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten payees by amount for each day."""
    return treasury.rank_largest_payouts(open_tables(spark, source).ledger)


def payout_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find payments far above the merchant's recent baseline."""
    return treasury.payout_outliers(open_tables(spark, source).ledger)


def settlement_replay(
    spark: SparkSession, source: Source, period: Period = TO_MONTH_END
) -> DataFrame:
    """Recompute all historical payments under the current settlement rules."""
    tables = open_tables(spark, source)
    minimum_cents = read_minimum_cents(tables.reference_values)
    return replay.replay_payments(
        tables.transactions, tables.owners, period, minimum_cents
    )


def minimum_policy_comparison(
    spark: SparkSession, source: Source, period: Period = TO_MONTH_END
) -> DataFrame:
    """Compare payment counts and held balances across candidate payout minimums."""
    tables = open_tables(spark, source)
    return replay.compare_minimums(tables.transactions, tables.owners, period)


def parameter_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each ledger entry's settings with the currently active ones."""
    tables = open_tables(spark, source)
    return terms.compare_with_settings(tables.ledger, Settings(tables.parameters))


def organisation_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each ledger entry with the current payer and flag misuse of the payer's account."""
    tables = open_tables(spark, source)
    payer = read_payer(tables.organisations, Settings(tables.parameters))
    return terms.compare_with_payer(tables.ledger, payer)


def reference_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each merchant's unsettled total, the payout minimum and the shortfall."""
    tables = open_tables(spark, source)
    totals_df = merchant_totals(tables.transactions, tables.terminals, tables.merchants)
    return terms.compute_shortfall_to_minimum(
        totals_df, read_minimum_cents(tables.reference_values)
    )

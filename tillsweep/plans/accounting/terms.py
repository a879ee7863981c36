"""Compare the ledger and unpaid balances with the current settings, payer and payout minimum."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, lit, substring

from tillsweep.functions.accounts import normalized_account
from tillsweep.functions.rules import is_credit
from tillsweep.plans.settlement.payouts import TITLE_WIDTH
from tillsweep.sources.settings import Payer, Settings

# Ledger columns populated from the setting of the same name when an entry is booked.
_BOOKED_SETTINGS = "trace", "remitter", "gst"


def compare_with_settings(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Return each entry's booked and current settings, to audit the values payees saw."""
    active_settings = {
        f"active_{name}": lit(settings.value(name.upper())).cast("string")
        for name in _BOOKED_SETTINGS
    }
    return (
        ledger.select("lodgement_nr", "created_ts", *_BOOKED_SETTINGS)
        .withColumns(active_settings)
        .withColumn("is_current", array(*_BOOKED_SETTINGS) == array(*active_settings))
    )


def compare_with_payer(ledger: DataFrame, payer: Payer) -> DataFrame:
    """Return each entry with the current payer's details, truncating the title as on a debit.

    `is_misrouted` flags debits from any other account and credits to the payer's own account.
    """
    is_payer_account = col("bsb").eqNullSafe(
        payer.bsb
    ) & normalized_account().eqNullSafe(payer.account_nr.lstrip("0"))
    return ledger.select(
        "lodgement_nr",
        "created_ts",
        "tran_code",
        "amount_cents",
        "bsb",
        "account_nr",
        lit(payer.org_id).cast("long").alias("payer_id"),
        lit(payer.bsb).alias("payer_bsb"),
        lit(payer.account_nr).alias("payer_account_nr"),
        substring(lit(payer.title).cast("string"), 1, TITLE_WIDTH).alias("payer_title"),
        (is_credit() == is_payer_account).alias("is_misrouted"),
    )


def compute_shortfall_to_minimum(totals: DataFrame, minimum_cents: int) -> DataFrame:
    """Compute how much more each merchant needs to exceed the minimum for a regular payout."""
    minimum = lit(minimum_cents).cast("long")
    shortfall = greatest(minimum + 1 - col("total_cents"), lit(0))
    return totals.select(
        "merchant_id",
        "total_cents",
        minimum.alias("minimum_cents"),
        shortfall.alias("shortfall_cents"),
    )

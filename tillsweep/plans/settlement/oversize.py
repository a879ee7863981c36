"""Split merchant payouts that exceed the amount limit of a single bank file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, when

from tillsweep.functions.money import integer_divide
from tillsweep.operators.joins import lookup_join, with_merchant_id
from tillsweep.operators.ordered import OrderedGroups, running_sum
from tillsweep.plans.settlement.payouts import is_paid
from tillsweep.sources.scratch import materialize


def split_oversize_payouts(
    payouts: DataFrame, unsettled: DataFrame, terminals: DataFrame, max_cents: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split each paid total above `max_cents` into pieces, with one credit per piece.

    Returns the payouts and a (txn_id, piece) mapping for those that were split, or None in place
    of the mapping if none were. Each credit equals the sum of its piece's transactions. The
    exception is a single amount above the limit, which is paid in instalments and stamped with
    the last instalment's lodgement number.
    """
    payouts = materialize(payouts)
    is_oversize = is_paid() & (col("total_cents") > max_cents)
    oversize = payouts.where(is_oversize).drop("piece", "txn_count", "total_cents")
    if oversize.isEmpty():
        return payouts, None
    oversize_terminals = materialize(
        lookup_join(terminals, oversize, "merchant_id", "left_semi")
    )
    txn_pieces = materialize(
        _assign_pieces(with_merchant_id(unsettled, oversize_terminals), max_cents)
    )

    extra_instalments = col("further")
    is_last = col("instalment") == col("further")
    remainder = col("cents") - extra_instalments * max_cents
    credits = (
        txn_pieces.groupBy("merchant_id", "piece")
        .agg(count("*").alias("rows"), F.sum("cents").alias("cents"))
        .withColumn("further", integer_divide(col("cents") - 1, max_cents))
        .withColumn("instalment", explode(sequence(lit(0), extra_instalments)))
        .withColumn("txn_count", when(is_last, col("rows")).otherwise(0))
        .withColumn("total_cents", when(is_last, remainder).otherwise(max_cents))
    )
    split_payouts = lookup_join(credits, oversize, "merchant_id").select(
        *payouts.columns
    )
    return payouts.where(~is_oversize).unionByName(split_payouts), txn_pieces.select(
        "txn_id", "piece"
    )


def _assign_pieces(transactions: DataFrame, max_cents: int) -> DataFrame:
    """Assign each transaction a `piece` based on its merchant's running total.

    Refunds sort first, then charges by descending amount, so a mis-keyed charge nets against its
    reversal. Piece 0 extends until the running total is positive. Later charges are bucketed by
    the preceding total, with a bucket width of half the limit. Charges that share a bucket stay
    within the limit, and any charge above half the limit gets its own piece.
    """
    cents = coalesce("amount_cents", lit(0))
    sort_keys = {"is_charge": cents > 0, "negated": -cents, "txn_id": col("txn_id")}
    keyed_txns = transactions.withColumns(sort_keys).select(
        "merchant_id", cents.alias("cents"), *sort_keys
    )
    preceding_total = col("so_far") - col("cents")
    return (
        OrderedGroups.of(materialize(keyed_txns), ["merchant_id"], list(sort_keys))
        .measure(so_far=running_sum(col("cents")))
        .with_columns(
            piece=when(
                preceding_total > 0, 1 + integer_divide(preceding_total, max_cents // 2)
            ).otherwise(0)
        )
        .rows
    )

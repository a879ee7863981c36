"""Fraud analysis on the bipartite graph of cards and the terminals where they are used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, some, when

from tillsweep.functions.nulls import all_not_null
from tillsweep.operators.components import assign_connected_groups
from tillsweep.operators.joins import lookup_join
from tillsweep.plans.fraud.breaks import build_card_sequence, is_balance_raised
from tillsweep.sources.scratch import materialize

RAISES_PER_LINK = 2
RANK_ITERATIONS = 10
DAMPING = 0.85


def find_fraud_rings(
    transactions: DataFrame, min_raises: int = RAISES_PER_LINK
) -> DataFrame:
    """Group cards connected by terminals where they repeatedly show raised balances."""
    edges = materialize(
        build_card_sequence(transactions)
        .rows.where(is_balance_raised() & all_not_null("terminal_id"))
        .groupBy("card_id", "terminal_id")
        .count()
        .where(col("count") >= min_raises)
    )
    members = materialize(assign_connected_groups(edges, "card_id", ["terminal_id"]))
    ring_sizes = (
        lookup_join(edges, members, "card_id")
        .groupBy("group_id")
        .agg(
            count_distinct("card_id").alias("ring_cards"),
            count_distinct("terminal_id").alias("ring_terminals"),
        )
    )
    return lookup_join(members, ring_sizes, "group_id").withColumnRenamed(
        "group_id", "ring_id"
    )


def score_terminal_risk(
    transactions: DataFrame, iterations: int = RANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Score terminals with personalized PageRank, seeded uniformly on cards with a raised balance.

    The graph is bipartite, so the final terminal scores depend on only one side of each earlier
    iteration. Computing only that side halves the work and gives the same result as updating all
    nodes `iterations` times.
    """
    card_terminal_pairs = materialize(
        build_card_sequence(transactions)
        .rows.groupBy("card_id", "terminal_id")
        .agg(some(is_balance_raised()).alias("raised"))
    )
    edges = card_terminal_pairs.where(all_not_null("terminal_id")).drop("raised")
    cards = materialize(
        card_terminal_pairs.groupBy("card_id")
        .agg(count("terminal_id").alias("degree"), some("raised").alias("is_suspect"))
        .where(col("degree") > 0)
    )
    seed = when(
        col("is_suspect"), 1 / max(cards.where("is_suspect").count(), 1)
    ).otherwise(0.0)

    def propagate_scores(
        nodes: DataFrame, score: Column, src_col: str, dst_col: str
    ) -> DataFrame:
        contributions = nodes.select(src_col, (score / col("degree")).alias("share"))
        incoming = lookup_join(edges, contributions, src_col).groupBy(dst_col)
        return incoming.agg(
            count("*").alias("degree"), (damping * F.sum("share")).alias("inflow")
        )

    restart = (1 - damping) * seed
    inflow = col("inflow")
    terminals = propagate_scores(
        cards, seed if iterations % 2 else restart, "card_id", "terminal_id"
    )
    for _ in range((iterations - 1) // 2):
        card_inflows = propagate_scores(
            materialize(terminals), inflow, "terminal_id", "card_id"
        )
        scored_cards = materialize(card_inflows.join(cards.drop("degree"), "card_id"))
        terminals = propagate_scores(
            scored_cards, restart + inflow, "card_id", "terminal_id"
        )
    return terminals.withColumnsRenamed(
        {"degree": "card_count", "inflow": "risk_score"}
    )

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every node merges into its lowest-hash neighbour, and the resulting groups become
the nodes of a smaller graph. The graph shrinks by a constant factor each time, so even a long
chain takes O(log n) iterations. High-degree nodes are only aggregated, never expanded into pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillsweep.operators.joins import lookup_join
from tillsweep.sources.scratch import materialize


def assign_connected_groups(
    links: DataFrame, member_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Return (`member_col`, group_id), grouping members that share the same `link_cols` values.

    Grouping is transitive, and group_id is the smallest member of the group. `links` must not
    contain nulls and is read several times.
    """
    min_members = links.groupBy(*link_cols).agg(F.min(member_col).alias("a"))
    leaders = find_connected_components(
        lookup_join(links, min_members, link_cols).select(
            "a", col(member_col).alias("b")
        )
    )
    members = links.select(member_col).distinct().withColumn("leader", col(member_col))
    labelled = materialize(_replace_with_leaders(members, "leader", leaders))
    group_ids = labelled.groupBy("leader").agg(F.min(member_col).alias("group_id"))
    return lookup_join(labelled, group_ids, "leader").drop("leader")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, leader) for each node that an (a, b) edge connects to a different node.

    All nodes in a component share one leader, an arbitrary representative of that component.
    """
    edges = _normalize_edges(edges)
    levels = []
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(levels))
        edges = _normalize_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leaders), "b", leaders
            )
        )
        levels.append(leaders)
    # Compose the mappings from the smallest level upwards, so the large tables are joined only once.
    components = levels.pop() if levels else edges.toDF("node", "leader")
    while levels:
        components = _replace_with_leaders(levels.pop(), "leader", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges.where(col("a") != col("b")).select(*endpoints).distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, leader), picking the lowest-hash node among each node and its neighbours."""
    a_has_min_hash = xxhash64(lit(seed), "a") <= xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(a_has_min_hash, col("a")).otherwise(col("b")).alias("leader"),
    )
    min_hash_leader = min_by("leader", xxhash64(lit(seed), "leader"))
    return materialize(candidates.groupBy("node").agg(min_hash_leader.alias("leader")))


def _replace_with_leaders(
    df: DataFrame, col_name: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in `col_name` with its leader, leaving unmatched nodes unchanged."""
    mapping = leaders.select(
        col("node").alias(col_name), col("leader").alias("_moved_to")
    )
    joined = lookup_join(df, mapping, col_name, "left")
    return joined.withColumn(col_name, coalesce("_moved_to", col_name)).drop(
        "_moved_to"
    )

"""Compute roots and depths in forests whose nodes are numbered within groups.

Pointer jumping with repeated joins would shuffle every node once per doubling of the depth. So it
first runs inside bounded blocks of consecutive nodes, which resolves every typical group in a
single aggregation. Only cross-block links are resolved with joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    log2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillsweep.functions.money import integer_divide
from tillsweep.operators.joins import lookup_join
from tillsweep.sources.scratch import materialize

BLOCK_NODES = 1 << 14


def find_roots(
    nodes: DataFrame, group_col: str, block_size: int = BLOCK_NODES
) -> DataFrame:
    """Return (`group_col`, id, parent_id, root_id, depth) for each node.

    `nodes` has a unique `id`, a gapless 1-based `position` within the group, and a `parent` struct
    with the same two fields of a node in the same group, or null for a root.
    """
    ancestors = materialize(_find_roots_within_blocks(nodes, group_col, block_size))
    unresolved = ancestors.where(~col("at_root"))
    if not unresolved.isEmpty():
        boundary_ids = unresolved.select(col("ancestor").alias("id")).distinct()
        boundary_nodes = materialize(ancestors.join(boundary_ids, "id", "left_semi"))
        while not boundary_nodes.where(~col("at_root")).isEmpty():
            boundary_nodes = materialize(_jump_pointers(boundary_nodes, boundary_nodes))
        ancestors = _jump_pointers(ancestors, boundary_nodes)
    return ancestors.select(
        group_col, "id", "parent_id", col("ancestor").alias("root_id"), "depth"
    )


def _find_roots_within_blocks(
    nodes: DataFrame, group_col: str, block_size: int
) -> DataFrame:
    """Resolve each node to its root, or to its first `ancestor` outside its block."""
    block = col("nodes")

    def make_pointer(target_index: Column, hops: Column) -> Column:
        return struct(
            target_index.cast("int").alias("up"), hops.cast("long").alias("hops")
        )

    def init_pointer(node: Column, index: Column) -> Column:
        parent_index = node["parent"]["position"] - block[0]["position"]
        parent_in_block = (parent_index >= 0) & (parent_index < size(block))
        return when(parent_in_block, make_pointer(parent_index, lit(1))).otherwise(
            make_pointer(index, lit(0))
        )

    def double_pointers(pointers: Column, _: Column) -> Column:
        return transform(
            pointers,
            lambda ptr: make_pointer(
                pointers[ptr.up].up, ptr.hops + pointers[ptr.up].hops
            ),
        )

    def resolve_node(node: Column, pointer: Column) -> Column:
        local_root = block[pointer.up]
        return struct(
            node["id"].alias("id"),
            node["parent"]["id"].alias("parent_id"),
            coalesce(local_root["parent"]["id"], local_root["id"]).alias("ancestor"),
            (pointer.hops + local_root["parent"].isNotNull().cast("long")).alias(
                "depth"
            ),
            local_root["parent"].isNull().alias("at_root"),
        )

    iterations = array_repeat(lit(0), ceil(log2(size(block))).cast("int"))
    final_pointers = aggregate(
        iterations, transform(block, init_pointer), double_pointers
    )
    return (
        nodes.groupBy(group_col, integer_divide(col("position"), block_size))
        .agg(
            sort_array(collect_list(struct("position", "id", "parent"))).alias("nodes")
        )
        .select(group_col, inline(zip_with(block, final_pointers, resolve_node)))
    )


def _jump_pointers(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Point each unresolved row at its ancestor's ancestor in `targets`, adding up the depths."""
    next_ancestors = targets.select(
        col("id").alias("ancestor"),
        struct("ancestor", "depth", "at_root").alias("onward"),
    )
    advanced = lookup_join(
        df.where(~col("at_root")), next_ancestors, "ancestor"
    ).withColumns(
        {
            "ancestor": col("onward.ancestor"),
            "depth": col("depth") + col("onward.depth"),
            "at_root": col("onward.at_root"),
        }
    )
    return df.where("at_root").unionByName(advanced.drop("onward"))

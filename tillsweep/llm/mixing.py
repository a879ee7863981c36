"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size word blocks.

The budget is split into blocks, which are allocated by highest quotient to sources and then to each
source's shards. A shard is repeated in full as many times as its quota allows. The remainder is a
contiguous range of blocks, starting at a seeded offset into the shard's documents concatenated in
seeded order. A document is therefore repeated only after every other document in its shard has
been used, and at most two documents per shard are truncated.

Planning uses word counts rather than the text itself. Documents are sorted within shards of bounded
size, so a large source is spread over many tasks; only source totals, and the shard totals of one
source, are ever ranked in a single partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from tillsweep.llm.corpus import broadcast_if_small, first_document_by_text, packed
from tillsweep.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    array_literal,
    coalesce_empty,
    make_struct,
)
from tillsweep.operators.joins import lookup_join
from tillsweep.sources.scratch import materialize

# The block size shrinks until the smallest target spans this many blocks, to limit rounding error.
MIN_BLOCKS_PER_SOURCE = 200
_ROW_KEY = ("doc_id", "digest")


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus word count.

    No word is sampled more than `max_repeats` times. `weights` is either a (source, weight)
    DataFrame, where missing sources have zero weight, or a sequence of numbers assigned round-robin
    to the sources in code point order, with the null source last.
    """

    weights: DataFrame | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_repeats: int = 2
    block_words: int = 1024
    shard_documents: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_repeats, self.block_words, self.shard_documents) < 1
        ):
            raise ValueError(f"no such mix: {self}")


def allocate_sainte_lague(
    parties: DataFrame, party_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Allocate each group's `seats` by highest quotient `votes` / (2n + 1), adding a `won` column.

    Ties are broken by `party_col` ascending, nulls last. A party's allocation differs from its
    exact quota by at most its vote share times half the number of parties, so only quotients within
    that margin are generated: a few per party, regardless of the number of seats.
    """
    group_window = Window.partitionBy(*group_cols)
    share = coalesce(try_divide("votes", F.sum("votes").over(group_window)), lit(0))
    margin = count("*").over(group_window) / 2
    with_bounds = parties.withColumns(
        {
            "certain": greatest(floor(share * (col("seats") - margin)), lit(0)),
            "possible": ceil(share * (col("seats") + margin)),
        }
    )
    with_open_seats = with_bounds.withColumn(
        "open", col("seats") - F.sum("certain").over(group_window)
    )
    quotient = col("votes") / (2 * col("held") + 1)
    rank = row_number().over(
        group_window.orderBy(quotient.desc(), asc_nulls_last(party_col))
    )
    return (
        with_open_seats.withColumn("held", explode(sequence("certain", "possible")))
        .withColumn("wins", (rank <= col("open")) & (col("votes") > 0))
        .groupBy(*parties.columns)
        .agg((F.max("certain") + count_if("wins")).alias("won"))
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count to a DataFrame with one row per `source` and its `source_size`.

    Demand beyond a source's capacity is redistributed to the others by weight (water-filling).
    With sources sorted by the order in which they saturate, each prefix gives a candidate level in
    words per unit of weight: the prefix is saturated and the rest share the remaining budget. The
    true level is the maximum candidate, so no iteration is needed.
    """
    if isinstance(config.weights, DataFrame):
        source_weights = config.weights.groupBy("source").agg(
            F.sum("weight").alias("weight")
        )
        weighted = lookup_join(
            sources, source_weights, "source", "left", nulls_match=True
        )
    else:
        source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        weight_array = array_literal(config.weights, "double")
        weighted = sources.withColumn(
            "weight", weight_array[source_index % len(config.weights)]
        )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = when(weight > 0, col("source_size") * config.max_repeats).otherwise(0)
    sort_keys = [try_divide(capacity, weight), col("source")]
    global_window = Window.partitionBy()
    preceding_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = Window.orderBy(*(key.desc() for key in sort_keys))
    budget = F.sum("source_size").over(global_window) * float(config.budget)
    remaining_budget = budget - coalesce(F.sum(capacity).over(preceding_window), lit(0))
    levels = weighted.withColumn(
        "level", try_divide(remaining_budget, F.sum(weight).over(suffix_window))
    )
    target = least(capacity.cast("double"), weight * F.max("level").over(global_window))
    return levels.select(*sources.columns, target.alias("target"))


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, source, shard, pieces) for each input row.

    `pieces` holds the sampled (start, end) word ranges, and `taken` is their total length. A null
    source is treated like any other source. A null or blank text has size 0 and is never sampled.
    Duplicate rows are counted separately, other columns are ignored, and empty input gives empty
    output. The result is deterministic for the same rows and seed.
    """
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shard",
        "pieces",
    )
    return _select_blocks(documents, config).select(*columns)


def mix_documents(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build the mixed dataset, with the input schema and one row per piece of `plan_mix`.

    A document sampled twice appears twice with the same doc_id. If a block boundary splits a
    document, `text` holds only the sampled words. Rows with the same doc_id, source and text all
    take their other columns from the row whose JSON representation sorts first.
    """
    plan = _select_blocks(documents, config).select(
        *_ROW_KEY, "size", "pieces", "n_rows"
    )
    plan = broadcast_if_small(
        plan.where(F.size("pieces") > 0), width=2 * config.max_repeats + 6
    )
    rows = packed(documents).withColumn(
        "digest", _row_digest("document.source", "document.text")
    )
    sampled = lookup_join(rows, plan.where("n_rows = 1"), _ROW_KEY, nulls_match=True)
    if not (duplicate_plan := plan.where("n_rows > 1")).isEmpty():
        # Deduplicate before the join, or each duplicate row would match the pieces of every copy.
        duplicates = lookup_join(
            rows,
            duplicate_plan.select(*_ROW_KEY).distinct(),
            _ROW_KEY,
            "left_semi",
            True,
        )
        deduplicated = duplicates.groupBy(*_ROW_KEY).agg(first_document_by_text())
        sampled = sampled.unionByName(
            lookup_join(duplicate_plan, deduplicated, _ROW_KEY, nulls_match=True)
        )

    text = col("document.text")
    length = col("end") - col("start")
    words = regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)
    excerpt = array_join(F.slice(words, col("start") + 1, length), "")
    text = when(length == col("size"), text).otherwise(excerpt)
    pieces = sampled.select("document", "size", inline("pieces"))
    return pieces.select(col("document").withField("text", text).alias("row")).select(
        "row.*"
    )


def _row_digest(source_col: str, text_col: str) -> Column:
    """Hash the source and text to distinguish rows that share a doc_id."""
    return xxhash64(isnull(source_col), source_col, text_col)


def _select_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    size = (
        regexp_count(coalesce_empty("text"), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    rows = documents.select(
        "doc_id", _row_digest("source", "text").alias("digest"), "source", size
    )
    rows = materialize(rows.groupBy(*rows.columns).agg(count("*").alias("n_rows")))
    n_words = col("size") * col("n_rows")
    sources = rows.groupBy("source").agg(
        F.sum(n_words).alias("source_size"),
        ceil(count("*") / config.shard_documents).alias("n_shards"),
    )
    sources = materialize(
        _compute_source_quotas(compute_source_targets(sources, config), config)
    )

    seed = lit(config.seed)
    sharded = lookup_join(
        rows, sources.select("source", "n_shards"), "source", nulls_match=True
    )
    sharded = sharded.withColumn("shard", pmod(xxhash64(seed, *_ROW_KEY), "n_shards"))
    shards = sharded.groupBy("source", "shard").agg(F.sum(n_words).alias("votes"))
    shards = allocate_sainte_lague(
        lookup_join(shards, sources, "source", nulls_match=True), "shard", ["source"]
    )
    block_size = col("block_words")
    shard_size = col("votes")
    quota = least(col("won") * block_size, shard_size * config.max_repeats)
    run_length = coalesce(try_mod(quota, shard_size), lit(0))
    run_start = (
        pmod(
            xxhash64(seed, "source", "shard"),
            floor((shard_size - run_length) / block_size) + 1,
        )
        * block_size
    )
    runs = shards.select(
        *("source", "shard", "source_size", "target"),
        floor(quota / greatest(shard_size, lit(1))).cast("int").alias("repeats"),
        run_start.alias("run_start"),
        (run_start + run_length).alias("run_end"),
    )

    shard_window = Window.partitionBy("source", "shard").orderBy(
        xxhash64(*_ROW_KEY, seed), *_ROW_KEY
    )
    with_offsets = sharded.withColumn(
        "offset", F.sum(n_words).over(shard_window) - n_words
    )
    size = col("size")
    offset = col("offset") + col("copy") * size
    full_pieces = array_repeat(
        make_struct(start=lit(0).cast("bigint"), end=size), col("repeats")
    )
    run_overlap = make_struct(
        start=greatest(col("run_start") - offset, lit(0)),
        end=least(col("run_end") - offset, size),
    )
    pieces = F.filter(
        concat(full_pieces, array(run_overlap)),
        lambda piece: piece["start"] < piece["end"],
    )
    return (
        lookup_join(
            with_offsets, materialize(runs), ["source", "shard"], nulls_match=True
        )
        .withColumn("copy", explode(sequence(lit(0), col("n_rows") - 1)))
        .withColumn("pieces", pieces)
        .withColumn(
            "taken", expr("aggregate(pieces, 0L, (n, p) -> n + p.end - p.start)")
        )
    )


def _compute_source_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Add `block_words` and `seats`, the number of blocks each source divides among its shards."""
    global_window = Window.partitionBy()
    target = col("target")
    max_block_size = floor(
        F.min(when(target > 0, target)).over(global_window) / MIN_BLOCKS_PER_SOURCE
    )
    block_size = greatest(least(max_block_size, lit(config.block_words)), lit(1))
    n_blocks = F.round(F.sum(target).over(global_window) / block_size).cast("bigint")
    parties = targets.withColumns(
        {"block_words": block_size, "votes": target, "seats": n_blocks}
    )
    return (
        allocate_sainte_lague(parties, "source")
        .drop("votes", "seats")
        .withColumnRenamed("won", "seats")
    )

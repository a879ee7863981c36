"""Digests of the turns parsed back from formatted chats, to verify that formatting is lossless."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    max_by,
    min_by,
    sha2,
    size,
    sort_array,
    stack,
    struct,
    transform,
)

from tillsweep.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    extract_loss_text,
    validation_flags,
)

_COUNT_COLUMNS = "n_turns", "loss_chars", "formatted_chars"


def compute_chat_digests(
    parts: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute counts, digests and validation flags per conversation from `format_parts` output.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256`
    hashes the unescaped text that counts toward the loss. Parts are parsed and counted
    independently. SHA-256 has no partial aggregation, so each of a conversation's two strings is
    collected in its own group, and a few copies of it must fit in a task's memory.
    """
    formatted = array_join("segments.text", "")
    turn_lines = transform(
        "turns", lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    parsed = parts.withColumns(
        {
            "turns": template.parse(formatted),
            "learned": extract_loss_text(col("segments"), template),
        }
    ).select(
        *(
            "conv_id",
            "part",
            "n_parts",
            "state",
            "learned",
            concat_ws("", turn_lines).alias("lines"),
        ),
        size("turns").cast("bigint").alias("n_turns"),
        length("learned").cast("bigint").alias("loss_chars"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    single_part = parsed.where("n_parts = 1").withColumns(
        {"turns_sha256": sha2("lines", 256), "loss_sha256": sha2("learned", 256)}
    )

    is_loss = col("is_loss")
    unpivoted = stack(lit(2), lit(False), "lines", lit(True), "learned")
    full_text = concat_ws(
        "", sort_array(collect_list(struct("part", "string")))["string"]
    )
    multi_part = (
        parsed.where("n_parts > 1")
        .select(
            "conv_id",
            "part",
            "state",
            *_COUNT_COLUMNS,
            unpivoted.alias("is_loss", "string"),
        )
        .groupBy("conv_id", is_loss)
        .agg(
            sha2(full_text, 256).alias("sha256"),
            max_by("state", "part").alias("state"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .groupBy("conv_id", "state", *_COUNT_COLUMNS)
        .agg(
            min_by("sha256", is_loss).alias("turns_sha256"),
            max_by("sha256", is_loss).alias("loss_sha256"),
        )
    )
    columns = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    return (
        single_part.select(*multi_part.columns)
        .union(multi_part)
        .select(*columns, *validation_flags(template))
    )

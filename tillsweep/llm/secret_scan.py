"""Secret scanning: detect and redact credentials in documents.

Each rule's regex runs only on the candidate documents returned by the trigram index. Rules
with no required trigram fall back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    concat,
    length,
    regexp_extract,
    when,
)

from tillsweep.llm import trigrams
from tillsweep.llm.corpus import broadcast_if_small
from tillsweep.llm.expressions import coalesce_empty
from tillsweep.llm.spans import to_spans, matches, redact
from tillsweep.operators.joins import lookup_join


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for one kind of secret.

    Matches whose capture `group` is shorter than `min_length` are dropped and not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def spans(self, text: Column) -> Column:
        def meets_min_length(match: Column) -> Column:
            secret = regexp_extract(match["value"], self.pattern, self.group)
            return length(secret) >= self.min_length

        all_matches = matches(text, self.pattern)
        return to_spans(
            F.filter(all_matches, meets_min_length) if self.min_length else all_matches,
            self.kind,
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Published formats for PEM private keys, JWTs, bearer tokens, URL credentials and API tokens.
FORMAT_RULES = (
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: bearer [A-Za-z0-9._~+/-]{16,}=*"),
    SecretRule("login", r"://[^\s:/@]++:[^\s/@]++@"),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return (doc_id, spans, redacted) for each input row, including duplicates.

    Spans are ordered by start offset, then by rule, and spans from different rules may overlap.
    Null or empty text has no spans and is returned unchanged. Rows with a null doc_id cannot be
    indexed, so all rules run on them. Other columns are ignored.

    `index` is the stored output of `trigrams.build_index` for the same documents. If omitted, the
    posting lists required by the rules are built first.
    """
    queries = {rule: trigrams.regex_to_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if queries[rule] != trigrams.MATCH_ALL]
    doc_id = col("doc_id")
    df = documents.select(doc_id, "text", trigrams.doc_block_id(doc_id).alias("block"))
    if indexed_rules:
        if index is None:
            required_trigrams = set().union(
                *(query.trigrams() for query in queries.values())
            )
            index = trigrams.build_index(documents, only=required_trigrams)
        candidates = trigrams.search_index(
            index, [queries[rule] for rule in indexed_rules]
        )
        df = lookup_join(
            df,
            broadcast_if_small(candidates, width=len(indexed_rules)),
            "block",
            "left",
        )

    def find_rule_spans(rule: SecretRule) -> Column:
        spans = rule.spans(coalesce_empty("text"))
        if rule not in indexed_rules:
            return spans
        is_candidate = (
            col("bitmaps")[indexed_rules.index(rule)].bitwiseAND(
                trigrams.doc_bit_mask(doc_id)
            )
            != 0
        )
        return when(is_candidate | doc_id.isNull(), spans).otherwise(array())

    spans = array_sort(
        concat(*map(find_rule_spans, rules)), lambda a, b: a["start"] - b["start"]
    )
    spans_df = df.select(doc_id, "text", spans.alias("spans"))
    return spans_df.select(
        doc_id, "spans", redact(col("text"), col("spans")).alias("redacted")
    )

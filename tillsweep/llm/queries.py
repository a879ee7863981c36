"""Queries that run each operator on its full input table with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    inline_outer,
    isnotnull,
    lower,
    lpad,
    sha2,
    size,
)

from tillsweep.llm import (
    mixing,
    pieces,
    pii,
    quality,
    secret_scan,
    simhash,
    urls,
    vector_search,
)
from tillsweep.llm.chat import INSTRUCT_TEMPLATE, format_conversations, format_parts
from tillsweep.llm.chat_digests import compute_chat_digests
from tillsweep.llm.collocations import mine_collocations
from tillsweep.llm.corpus import SCHEMAS, read_corpus
from tillsweep.llm.negatives import Mining, mine_negatives
from tillsweep.llm.packing import (
    assemble_sequences,
    audit_packing,
    chunk_documents,
    pack,
)
from tillsweep.llm.phrase_counts import Counting
from tillsweep.llm.pii_labelers import RULE_BASED_KINDS
from tillsweep.llm.spans import format_spans
from tillsweep.llm.tokens import Encoder
from tillsweep.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity_model
from tillsweep.llm.trigrams import build_index
from tillsweep.llm.vectors import quantize_embeddings
from tillsweep.sources.scratch import materialize
from tillsweep.sources.tables import read_table

SITE_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)
NEAR_DEDUP_CONFIG = simhash.SimHashConfig(shingle_words=3, max_distance=2)
TRAINING_MIX = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_repeats=2)
TRIPLET_MINING_CONFIG = Mining(
    positives=5, negatives=10, least_percent=30, most_percent=90, scale=256
)
ANCHOR_INTERVAL = 100
PHRASE_COUNT_CONFIG = Counting(min_count=30, longest=4)
SEQUENCE_TOKENS = 2048


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_toxicity_classifier(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labeled documents, excluding the holdout set."""
    labels = read_corpus(documents.sparkSession, data_dir, "labels")
    return train_toxicity_model(documents, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    documents = read_corpus(spark, data_dir, "documents")
    score = fit_toxicity_classifier(documents, data_dir).score(col("text"))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def url_verdicts(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked.

    The page text supplies the vocabulary and, if no labels are given, is used to flag unwanted pages.
    """
    pages = read_corpus(spark, data_dir, "pages")
    text = urls.strip_html_tags(col("html"))
    labels = (
        read_table(spark, labels_path, SCHEMAS["page_labels"]) if labels_path else None
    )
    texts = pages.select(text.alias("text"))
    model = urls.train_url_model(
        pages, texts, labels, flagged=urls.is_unwanted_text(text)
    )
    return urls.classify_urls(pages, SITE_RULES, model)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the rule-based kinds."""
    documents = read_corpus(spark, data_dir, "documents")
    spans_df = pii.find_pii(documents, pii.train_pii_model(documents))
    return _build_span_report(spans_df, [kind.name for kind in RULE_BASED_KINDS])


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with its loss mask and turn order validation."""
    return format_conversations(
        read_corpus(spark, data_dir, "conversations"), INSTRUCT_TEMPLATE
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and digests for each conversation as parsed back from its training text."""
    return compute_chat_digests(
        format_parts(read_corpus(spark, data_dir, "conversations"), INSTRUCT_TEMPLATE)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_corpus(spark, data_dir, "documents"), NEAR_DEDUP_CONFIG
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mixing.plan_mix(
        read_corpus(spark, data_dir, "documents"), TRAINING_MIX
    ).drop("pieces")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the base rules."""
    spans_df = secret_scan.find_secrets(read_corpus(spark, data_dir, "documents"))
    return _build_span_report(spans_df, [rule.kind for rule in secret_scan.BASE_RULES])


def trigram_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full trigram index, sorted within partitions so that searches can skip data."""
    return build_index(read_corpus(spark, data_dir, "documents")).sortWithinPartitions(
        "trigram"
    )


def pattern_search(
    spark: SparkSession,
    data_dir: str,
    index_path: str,
    rules: Sequence[secret_scan.SecretRule],
) -> DataFrame:
    """Return the doc_id and span of each match of `rules`, using a stored trigram index."""
    documents = read_corpus(spark, data_dir, "documents")
    spans_df = secret_scan.find_secrets(
        documents, rules, spark.read.parquet(index_path)
    )
    return spans_df.select("doc_id", inline_outer("spans")).where(isnotnull("kind"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and failure bitmasks, usable with any policy."""
    return quality.evaluate_quality_rules(read_corpus(spark, data_dir, "documents"))


def quality_ablations(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Ablate each policy's rules using stored `quality_ledger` output, without reading the text."""
    policies = quality.BASE_POLICY, quality.CURRENT_POLICY
    return quality.ablate_rules(spark.read.parquet(ledger_dir), policies).sort(
        "policy_version", "rule"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, its failed rules and whether it is kept."""
    rule_results = materialize(quality_ledger(spark, data_dir))
    return quality.apply_policy(rule_results).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (quality.BASE_POLICY.violations() != 0).alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )


def token_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    documents = read_corpus(spark, data_dir, "documents")
    return pieces.encode_documents(documents, pieces.Vocabulary.load(model_path))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding."""
    vectors = quantize_embeddings(read_corpus(spark, data_dir, "embeddings"), scale=256)
    index_files = materialize(vector_search.build_index_files(vectors))
    return vector_search.search_top_k(
        index_files, vectors.where(col("vec_id") % 50 == 0), k=5
    ).drop("n_read")


def read_labelled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "embeddings", label="bigint")


def mine_sampled_negatives(
    embeddings: DataFrame,
    mining: Mining = TRIPLET_MINING_CONFIG,
    anchor_every: int = ANCHOR_INTERVAL,
) -> DataFrame:
    """Mine hard negatives for each anchor's top positives.

    Anchors are the embeddings whose `vec_id` is a multiple of `anchor_every`.
    """
    return mine_negatives(embeddings, col("vec_id") % anchor_every == 0, mining)


def hard_negatives(
    spark: SparkSession,
    data_dir: str,
    mining: Mining = TRIPLET_MINING_CONFIG,
    anchor_every: int = ANCHOR_INTERVAL,
) -> DataFrame:
    """Mine training triplets from the labeled embeddings."""
    return mine_sampled_negatives(
        read_labelled_embeddings(spark, data_dir), mining, anchor_every
    )


def collocations(
    spark: SparkSession,
    data_dir: str,
    counting: Counting = PHRASE_COUNT_CONFIG,
    top: int = 2000,
) -> DataFrame:
    """Return the top collocations per language, by default 2,000 phrases of two to four words."""
    return mine_collocations(read_corpus(spark, data_dir, "documents"), counting, top)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks = _load_document_chunks(spark, data_dir, model_path, capacity)
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity)


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return assemble_sequences(
        pack(_load_document_chunks(spark, data_dir, model_path, capacity), capacity)
    )


def packing_audit(
    spark: SparkSession, packed_path: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Validate stored `packed_pieces` output and compare its sequence count to the lower bound."""
    schema = dict.fromkeys(["sequence_id", "offset", "length"], "bigint")
    return audit_packing(read_table(spark, packed_path, schema), capacity)


def _load_document_chunks(
    spark: SparkSession, data_dir: str, model_path: str | None, capacity: int
) -> DataFrame:
    documents = read_corpus(spark, data_dir, "documents")
    return chunk_documents(documents, Encoder.load(model_path), capacity, end_id=0)


def _build_span_report(spans_df: DataFrame, base_kinds: list[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )

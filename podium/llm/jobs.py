"""Job entry points for the corpus operators. Each takes a session and a data directory and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from podium.functions.measures import coalesce_zero
from podium.functions.text import ascii_lower
from podium.llm.bpe import encode_texts
from podium.llm.chat import format_conversations
from podium.llm.embedding_dedup import cluster_embeddings
from podium.llm.license_rules import PRIORITIES
from podium.llm.license_scan import scan_licenses
from podium.llm.main_text import extract_main_text
from podium.llm.mixing import MixConfig, allocate_copies
from podium.llm.quality import score_quality, train_quality_model
from podium.llm.secret_rules import BASE_RULES
from podium.llm.secret_scan import scan_secrets
from podium.llm.simhash import simhash_groups
from podium.llm.tables import read_corpus
from podium.llm.token_files import read_tokens, write_tokens
from podium.llm.vector_shard import SearchConfig
from podium.sources.scratch import resolve_output_folder


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer_path, packed=True, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    volume: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the number of words each document contributes to a mix with source weights cycling through 3, 1 and 2."""
    config = MixConfig(volume=volume, max_copies=max_copies, seed=seed)
    allocations = allocate_copies(read_corpus(spark, data_dir, "documents"), config)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans as kind:start:end, with counts and a digest for the three base kinds.

    If ``ledger_dir`` is set, texts that an earlier run scanned with the same rules are not rescanned.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        read_corpus(spark, data_dir, "documents"), ledger_dir=ledger_dir
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the positions of the three base phrases.

    Base phrases count even when a more specific rule suppresses them. The score scales with the highest detection
    priority: 0 for no match, 0.25 for a bare name, 1 for an SPDX tag or a licence URL.
    """

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections["label"])), ",")

    base_detections = F.filter("detections", lambda detection: detection["is_base"])
    retained_detections = F.filter(
        "detections", lambda detection: detection["is_base"] | ~detection["suppressed"]
    )
    return scan_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(retained_detections).alias("labels"),
        (
            coalesce_zero(array_max(retained_detections["priority"]))
            / max(PRIORITIES.values())
        ).alias("score"),
    )


def page_articles(spark: SparkSession, data_dir: str, min_pages: int = 4) -> DataFrame:
    """Return each page's main text, with its host's template removed, and its character count."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"), min_pages)
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def reply_ordered_chats(
    spark: SparkSession, data_dir: str, part_messages: int = 256
) -> DataFrame:
    """Format each thread as reply-ordered conversations with quoted text removed, both as messages and as ChatML."""
    return format_conversations(
        read_corpus(spark, data_dir, "conversations"), part_messages=part_messages
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write all documents to token id files, read them back, and return each document's position and checksum."""
    output_folder = resolve_output_folder(spark, output_dir)
    write_tokens(
        read_corpus(spark, data_dir, "documents"), output_folder, tokenizer_path, end_id
    )
    stored_tokens = read_tokens(spark, output_folder, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def embedding_duplicates(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.93,
    min_recall: float = 0.98,
) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its cluster, and whether deduplication keeps it."""
    clusters = cluster_embeddings(
        read_corpus(spark, data_dir, "embeddings"),
        SearchConfig(threshold, min_recall=min_recall),
    )
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def simhash_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum doc_id in its near-duplicate group."""
    groups = simhash_groups(
        read_corpus(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", lpad(ascii_lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    max_training_rows: int = 20_000,
    min_score: float = 0.5,
) -> DataFrame:
    """Train a tree model on the labelled documents and return each document's statistics, score and keep flag."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(
        docs, read_corpus(spark, data_dir, "labels"), max_training_rows
    )
    return score_quality(docs, model, min_score).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )

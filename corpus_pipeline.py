"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages but the
last preserve the input columns. Null text is treated as empty, empty input produces empty output, and other
nulls and extra columns pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from podium.llm.bpe import encode_texts
from podium.llm.mixing import mix_sources
from podium.llm.quality import filter_by_quality, train_quality_model
from podium.llm.secret_scan import redact_secrets
from podium.llm.simhash import drop_near_duplicates
from podium.llm.tables import read_corpus
from podium.sources.scratch import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or rejected by a tree model trained on the ``labels`` table."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights. Copies keep their doc_id."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token count, token ids and decoded text."""
    return encode_texts(docs, with_decoded=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in shared cluster storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs

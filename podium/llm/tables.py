"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<table_name>.parquet`` using its stored schema, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")

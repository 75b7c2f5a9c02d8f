"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feltmill.sources.tables import read_table, table_path, ensure_min_parallelism

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
EMBEDDINGS_SCHEMA = {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
CONVERSATIONS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents, including language and source where known."""
    return ensure_min_parallelism(
        read_table(spark, table_path(data_dir, "documents"), DOCUMENTS_SCHEMA), "doc_id"
    )


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings, with one vector and its class label per row."""
    return read_table(spark, table_path(data_dir, "embeddings"), EMBEDDINGS_SCHEMA)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages."""
    return read_table(spark, table_path(data_dir, "pages"), PAGES_SCHEMA)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0 or 1) quality and toxicity labels for annotated documents."""
    return read_table(spark, table_path(data_dir, "labels"), LABELS_SCHEMA)


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat conversations, with one row per turn."""
    return read_table(
        spark, table_path(data_dir, "conversations"), CONVERSATIONS_SCHEMA
    )

"""Small test corpora. All texts are synthetic, and some are deliberate edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession

from feltmill.llm.tables import DOCUMENTS_SCHEMA
from feltmill.sources.tables import create_small_df
from tests.support.archive import read_fixture_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces   before\n\n and\u00a0\u2003 \u3000 after \u0085 ",
    "it's 'll don't  's x'd",
    "Ünïcödé 漢字 🙂🙂 \U00010570 \u0870 \x00 ▁ <s> </s> <0x0A> İ",
    "before <|endoftext|> and\n\n <|endoftext|>after",
    "1234 5678.90 !!! $$$",
    "x" * 5000,
    " " * 3000 + "y",
]


def load_sample_texts(count: int) -> list[str]:
    return read_fixture_table("sf0.001", "documents")["text"].to_pylist()[:count]


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(num_words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return create_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    )


def create_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))

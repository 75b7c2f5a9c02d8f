"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return the ``documents`` schema. Every stage ignores extra columns, never truncates long texts, and
returns empty output for empty input. To run as a script: ``spark-submit corpus_pipeline.py data/ out/``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from feltmill.llm import tables
from feltmill.llm.jaccard import drop_near_duplicates
from feltmill.llm.language import fit_language_model, identify_languages
from feltmill.llm.mixing import apply_mix, plan_mix
from feltmill.llm.packing import assemble_sequences, pack_pieces, shard_count
from feltmill.llm.pii import fit_pii_model, redact_pii
from feltmill.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    resolve_tokenizer_path,
)
from feltmill.llm.token_ids import tokenize_into_chunks
from feltmill.sources.scratch import materialize

# Just below 0.5, so documents with long quotations in another language pass the filter.
MIN_LANGUAGE_SCORE = 0.45


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages and fill in missing labels.

    Existing ``lang`` values are preserved, and ties are broken by the model's language order. Texts that
    are null, empty or contain no letters are dropped. If the corpus has no labels, all other texts are
    kept and labelled ``und``. Duplicate rows are evaluated independently.
    """
    model = fit_language_model(docs)
    predictions = identify_languages(docs.select(*tables.DOCUMENTS_SCHEMA), model)
    filtered = predictions.filter(
        f"score >= {MIN_LANGUAGE_SCORE}" if model.languages else r"text RLIKE r'\p{L}'"
    )
    return filtered.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *tables.DOCUMENTS_SCHEMA
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null and empty texts are never treated as duplicates and are kept. Rows with a null id are dropped.
    When rows share an id, the first in sort order is kept.
    """
    return drop_near_duplicates(
        docs.select(*tables.DOCUMENTS_SCHEMA), words=5, threshold=0.8
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, keeping all rows, including duplicates.

    Null and empty texts are unchanged. Overlapping spans are merged and take the first span's label.
    """
    redacted = redact_pii(docs.select(*tables.DOCUMENTS_SCHEMA), fit_pii_model(docs))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep the original id.

    A null source is treated as a separate source. Null and empty texts have no words and are dropped, as
    are rows with a null id. When rows share an id, the first in sort order is used.
    """
    return apply_mix(
        docs.select(*tables.DOCUMENTS_SCHEMA), plan_mix(docs, SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks, with their token ``ids``, into 2048-token sequences.

    Copies of a chunk never share a sequence, as that would teach a model to repeat itself. A null or
    empty text produces only the end-of-document token. Chunks of equal length are packed in id order.
    """
    chunks = tokenize_into_chunks(
        docs,
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT,
    )
    checksummed = chunks.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )
    packed = pack_pieces(
        checksummed, SEQUENCE_LENGTH, shard_count(docs), copies_apart=True
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training sequences of a data folder's documents as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("destination")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    assemble_sequences(run(spark, args.data_dir)).write.parquet(args.destination)


if __name__ == "__main__":
    main()

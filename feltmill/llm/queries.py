"""Queries that run the corpus operators with production settings on full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from feltmill.llm import tables
from feltmill.llm.block_max import quantize, top_k_by_block_max
from feltmill.llm.jaccard import similar_documents
from feltmill.llm.language import fit_language_model, identify_languages
from feltmill.llm.mixing import plan_mix
from feltmill.llm.one_bit import nearest_by_one_bit_codes
from feltmill.llm.packing import pack_pieces, shard_count
from feltmill.llm.pii import find_pii, fit_pii_model
from feltmill.llm.pii_patterns import BASE_KINDS
from feltmill.llm.product_codes import encode_vectors, fit_codebooks, with_group_error
from feltmill.llm.token_counts import count_tokens
from feltmill.llm.token_ids import tokenize_into_chunks
from feltmill.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from feltmill.operators.joins import HotKeys

SCORED_VOCABULARY = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH, END_OF_DOCUMENT = 2048, 0
SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    counts = count_tokens(
        tables.documents(spark, data_dir),
        resolve_tokenizer_path(SCORED_VOCABULARY, tokenizer_dir),
    )
    return counts.select("doc_id", "n_tokens")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's position and token id checksum."""
    docs = tables.documents(spark, data_dir)
    chunks = tokenize_into_chunks(
        docs,
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_LENGTH,
        shard_count(docs),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return similar_documents(
        tables.documents(spark, data_dir), words=4, threshold=0.85, count_links=False
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% flagged as ``held_out`` from training."""
    docs = tables.documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 = 2")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top 5 other vectors by inner product, quantising in steps of 1/256."""
    vectors = quantize(tables.embeddings(spark, data_dir), 256)
    return top_k_by_block_max(vectors, vectors.filter("id % 50 = 0"), 5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base pattern matches."""
    docs = tables.documents(spark, data_dir)
    base_spans_expr = "filter(pii, span -> span.base)"
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return find_pii(docs, fit_pii_model(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({base_spans_expr}, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans(base_spans_expr)}, 256) AS base_sha256",
        f"{format_spans('pii')} AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix with source weights cycling through 5, 2, 1."""
    return plan_mix(tables.documents(spark, data_dir), SOURCE_WEIGHTS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, find its 20 approximate nearest neighbours by inner product, excluding itself."""
    vectors = tables.embeddings(spark, data_dir)
    return nearest_by_one_bit_codes(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page using URL rules, falling back to the labels of pages on the same host.

    Pages are joined to labels on the document id at the end of the URL path. A page is ``bad`` if it is
    labelled toxic or low quality. Page content and hostname keywords are not used.
    """
    pages = tables.pages(spark, data_dir)
    url_doc_ids = pages.selectExpr(
        "url",
        r"try_cast(regexp_extract(url, r'^[^?#]*/([0-9]++)(?:\.html?|/)?(?:[?#]|$)') AS bigint) AS doc_id",
    )
    labels = tables.labels(spark, data_dir).filter(
        "coalesce(quality, toxic) IS NOT NULL"
    )
    url_labels = (
        HotKeys(url_doc_ids, ["doc_id"])
        .join(url_doc_ids, labels)
        .selectExpr("url", "(toxic = 1 OR quality = 0) IS TRUE AS bad")
    )
    return classify_urls(pages.select("page_id", "url"), url_labels, URL_RULES).drop(
        "url"
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode vectors using 16 codebooks of 64 centroids, reporting quantisation error per vector and per label."""
    vectors = tables.embeddings(spark, data_dir)
    codebooks = fit_codebooks(vectors, parts=16, entries=64, rounds=2, scale=256)
    codes = encode_vectors(vectors, codebooks).drop("embedding")
    return with_group_error(codes, "label", "label_error").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.sha256}' AS codebooks_sha256",
    )

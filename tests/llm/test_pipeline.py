"""Test each pipeline stage on documents with injected edge cases. The injected texts are synthetic."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from feltmill.llm import queries
from feltmill.llm.pii import fit_pii_model, redact_pii
from feltmill.llm.tables import DOCUMENTS_SCHEMA
from feltmill.llm.token_counts import count_tokens
from feltmill.llm.token_ids import ID_TYPE
from feltmill.sources.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.archive import read_fixture_table, write_rows
from tests.support.compare import collect_concurrently, collect_rows

NULL, JUNK, UNLABELLED, COPY, NEAR_COPY, PERSONAL = range(1000, 1006)


@pytest.fixture(scope="module")
def planted():
    base_rows = read_fixture_table("sf0.001", "documents").to_pylist()
    first_row = base_rows[0]
    words = base_rows[0]["text"].split()
    overrides = {
        NULL: {"text": None, "lang": None, "source": None, "n_chars": None},
        JUNK: {"text": "123 456 ### 789"},
        UNLABELLED: {"text": " ".join(words[::2]), "lang": None, "source": None},
        COPY: {},
        NEAR_COPY: {"text": first_row["text"] + " the end"},
        PERSONAL: {"text": " ".join(words[::-1]) + " jo@mail.example.org"},
    }
    return [
        *base_rows,
        base_rows[1],
        *(
            {**first_row, **values, "doc_id": doc_id}
            for doc_id, values in overrides.items()
        ),
    ]


@pytest.fixture(scope="module")
def stages(spark, planted, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("no-documents")
    write_rows([], "documents", empty_dir / "documents.parquet")
    with ThreadPoolExecutor(1) as pool:
        results = {
            "of nothing": pool.submit(
                lambda: collect_rows(corpus_pipeline.run(spark, str(empty_dir)))
            )
        }
        docs_df = create_documents_df(spark, planted)
        for name, stage in corpus_pipeline.STAGES:
            docs_df = materialize(
                stage(
                    spark,
                    with_conflicting_columns(docs_df, "score", "size", "copies"),
                    "",
                )
            )
            results[name] = collect_rows(docs_df)
    return results


def by_id(rows: list[dict]) -> dict[int, dict]:
    return {row["doc_id"]: row for row in rows}


def test_intermediate_stages_preserve_schema_and_pipeline_handles_empty_input(stages):
    assert all(
        list(stages[name][0]) == list(DOCUMENTS_SCHEMA)
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert stages["of nothing"].result() == []


def test_language_id_drops_null_and_junk_texts_and_retains_most_others(stages, planted):
    retained_docs = by_id(stages["language_id"])
    dropped_ids = by_id(planted).keys() - retained_docs.keys()
    assert {NULL, JUNK} <= dropped_ids and len(dropped_ids) <= 5
    assert retained_docs[UNLABELLED]["lang"] == planted[0]["lang"]


def test_deduplication_keeps_one_document_per_cluster(stages):
    deduplicated = stages["near_duplicates"]
    assert (
        len({row["text"] for row in deduplicated})
        == len(deduplicated)
        >= 0.8 * len(stages["language_id"])
    )
    assert by_id(deduplicated).keys() & {0, COPY, NEAR_COPY} == {0}


def test_pii_is_redacted_without_dropping_documents(stages):
    before = by_id(stages["near_duplicates"])
    after = by_id(stages["pii"])
    assert before.keys() == after.keys()
    assert after[PERSONAL]["text"].endswith(" [EMAIL]")
    assert all(row["n_chars"] == len(row["text"]) for row in after.values())
    assert all(
        row["text"] == before[doc_id]["text"]
        for doc_id, row in after.items()
        if "[" not in row["text"]
    )


def test_packing_preserves_upsampled_copies(stages):
    copy_counts = Counter(row["doc_id"] for row in stages["mixing"])
    assert set(copy_counts.values()) == {1, 2, 3}
    assert (
        Counter(piece["doc_id"] for piece in stages["packing"] if piece["piece"] == 0)
        == copy_counts
    )
    assert len(
        {(p["doc_id"], p["piece"], p["sequence_id"]) for p in stages["packing"]}
    ) == len(stages["packing"])

    tokenizer = tokenizers.Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
    )
    ids = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 0], ID_TYPE)
        for row in stages["mixing"]
    }
    assert all(
        p["ids"] == ids[p["doc_id"]][p["start"] :][: p["length"]].tobytes()
        for p in stages["packing"]
    )


def test_stages_handle_unlabelled_null_empty_and_long_texts(spark):
    long_text = generate_text(60_000, seed=1)
    docs_df = documents(
        spark, [None, "", long_text, f"{long_text} jo@mail.example.org"]
    )
    futures = collect_concurrently(
        {
            name: partial(stage, spark, docs_df, "")
            for name, stage in corpus_pipeline.STAGES
        }
    )

    def get_output(stage: str, column: str) -> list[tuple]:
        return sorted((row["doc_id"], row[column]) for row in futures[stage].result())

    assert get_output("language_id", "lang") == [(2, "und"), (3, "und")]
    assert get_output("near_duplicates", "text") == [(0, None), (1, ""), (2, long_text)]
    assert get_output("pii", "text") == [
        (0, None),
        (1, ""),
        (2, long_text),
        (3, f"{long_text} [EMAIL]"),
    ]
    assert get_output("mixing", "source") == [(2, None), (3, None)]
    assert (
        get_output("packing", "length")[:2] == [(0, 1), (1, 1)]
        and get_output("packing", "length").count((2, 2048)) > 60
    )


def test_operators_handle_invalid_utf8(spark):
    # Deliberately corrupted: the first byte is not valid UTF-8.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, concat(string(X'FF'), ' jo@mail.example.org') AS text"
    )
    assert redact_pii(docs_df, fit_pii_model(docs_df)).first().text == "\ufffd [EMAIL]"
    assert (
        count_tokens(docs_df, queries.resolve_tokenizer_path(queries.SCORED_VOCABULARY))
        .select("n_tokens")
        .first()[0]
        > 0
    )
    assert corpus_pipeline.pack_sequences(spark, docs_df, "").count() == 1

"""Test the Merkle manifest against a pure Python reference tree. All documents are synthetic."""

import random

import pytest

from feltmill.llm.merkle import (
    LEAF_FIELDS,
    build_manifest,
    leaf_digest,
    compute_merkle_root,
    verify_delivery,
    verify_revisions,
)
from feltmill.sources.scratch import materialize
from feltmill.sources.tables import with_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.plain_merkle import hash_leaf, manifest_of, verify_row
from tests.support.compare import assert_same_rows, select_columns, collect_rows


def corpus(docs_per_source: dict[str | None, int]) -> list[dict]:
    rng = random.Random(4)
    ids = iter(rng.sample(range(-(2**61), 2**61), sum(docs_per_source.values())))
    return [
        {
            "doc_id": next(ids),
            "source": source,
            "lang": rng.choice(["en", None]),
            "n_chars": n or None,
            "text": text,
        }
        for source, num_docs in docs_per_source.items()
        for n, text in enumerate(rng.choices(EDGE_CASE_TEXTS, k=num_docs))
    ]


def test_manifest_matches_reference_across_tree_shapes_and_blocks(spark, capsys):
    docs_per_source = {
        None: 3,
        "": 1,
        "é": 2,
        "￿": 4,
        "🙂": 9,
        "Z": 10,
        "a": 27,
        "hot": 100,
        "b": 81,
        "c": 82,
        "d": 1,
    }
    rows = corpus(docs_per_source)
    rows += [
        rows[0],
        rows[0],
        {**rows[1], "text": "same id"},
        {**rows[2], "doc_id": None},
    ]
    no_coalesce_spark = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    docs = with_conflicting_columns(
        create_documents_df(no_coalesce_spark, rows), "leaf", "tree", "rank", "item"
    )
    manifest = build_manifest(docs, fan_out=3, block_levels=2)
    assert_same_rows(
        manifest, select_columns(manifest_of(rows, fan_out=3), manifest.columns)
    )

    manifest.select("proof").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Python" not in plan


def test_modified_text_fails_proof_verification(spark):
    rows = [
        *corpus({"a": 257, "b": 16, "c": 17, None: 1}),
        {"doc_id": 7, "source": "b", "text": "Long " * 500_000},
    ]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "replace(text, ' ', '') AS squeezed"
    )
    manifest_entries = manifest_of(rows)
    expected = [
        verify_row(row, {**row, "text": row["text"] and row["text"].replace(" ", "")})
        for row in manifest_entries
    ]
    assert {row["verified"] for row in expected} == {True, False}
    assert_same_rows(verify_revisions(docs, {"text": "squeezed"}), expected)


def test_manifest_handles_single_document_empty_input_and_invalid_fan_out(spark):
    (doc,) = corpus({None: 1})
    (entry,) = collect_rows(build_manifest(create_documents_df(spark, [doc])))
    assert (entry["leaf"], entry["subroot"], entry["root"], entry["proof"]) == (
        *[hash_leaf(doc)] * 3,
        [],
    )
    assert build_manifest(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two children"):
        build_manifest(create_documents_df(spark, []), fan_out=1)


def test_delivery_verification_trusts_only_the_root(spark):
    rows = [
        {**row, "doc_id": doc_id}
        for doc_id, row in enumerate(corpus({"a": 20, "b": 3}))
    ]
    manifest = materialize(build_manifest(create_documents_df(spark, rows)))
    forged_row = {**rows[3], "text": "forged"}
    tampered_manifest = manifest.replace(
        hash_leaf(rows[3]), hash_leaf(forged_row), "leaf"
    )
    delivered_rows = [
        {**rows[1], "lang": "xx"},
        rows[2],
        rows[2],
        forged_row,
        *rows[4:],
        {**rows[5], "doc_id": None},
    ]
    statuses = verify_delivery(
        create_documents_df(spark, delivered_rows),
        tampered_manifest,
        manifest_of(rows)[0]["root"],
    )
    expected_failures = {
        0: "missing",
        1: "altered",
        2: "altered",
        3: "unlisted",
        None: "unlisted",
    }
    assert (
        dict(statuses.collect())
        == dict.fromkeys(range(23), "intact") | expected_failures
    )


def test_only_complete_manifest_reproduces_published_root(spark):
    rows = corpus({None: 1, "a": 30, "b": 2, "c": 1})
    manifest = create_documents_df(spark, rows).withColumn(
        "leaf", leaf_digest(*LEAF_FIELDS)
    )
    partial_manifest = manifest.filter(f"doc_id <> {rows[7]['doc_id']}")
    full_root, partial_root = (
        manifest_of(input_rows, fan_out=3)[0]["root"]
        for input_rows in (rows, rows[:7] + rows[8:])
    )
    assert compute_merkle_root(manifest, fan_out=3, block_levels=2) == full_root
    assert (
        compute_merkle_root(partial_manifest, fan_out=3, block_levels=2)
        == partial_root
        != full_root
    )
    assert compute_merkle_root(manifest.filter("doc_id IS NULL")) is None

"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations

import pyarrow as pa
import pytest

from feltmill.llm import jaccard, overlaps, queries
from feltmill.operators import joins
from feltmill.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.archive import get_fixture_dir
from tests.support.compare import assert_same_rows, collect_concurrently, select_columns
from tests.support.plain_ranking import reference_components
from tests.support.plain_sql import run_reference_query


def brute_force_components(
    texts: list[str | None], shingle_size: int, threshold: str
) -> list[dict]:
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        - {()}
        for tokens in tokenized
    ]
    links = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= Fraction(threshold) * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = reference_components(
        [*links, *([doc_id] for doc_id in range(len(shingle_sets)))]
    )
    degrees = Counter(doc_id for link in links for doc_id in link)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": components[doc_id],
            "n_links": degrees[doc_id],
        }
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Build exact duplicates, a near-duplicate cluster, a long chain, a shared passage and threshold boundary cases."""
    rng = random.Random(4)
    passage = generate_text(60, 1)
    base_words = generate_text(120, 2).split()
    chain_words = generate_text(400, 3).split()

    def make_variant(num_edits: int) -> str:
        words = list(base_words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice("abc")
        return " ".join(words)

    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[
            "A b",
            "a\tB",
            "b a",
            "É b",
            "é b",
            "a b c",
            "a b c d",
            "la " * 9,
            "la " * 50,
        ],
        *(make_variant(i % 5) for i in range(80)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(
            f"{passage} {generate_text(num_words, 100 + num_words)}"
            for num_words in range(40)
        ),
        *(generate_text(num_words, 5) for num_words in (19, 20, 23, 24)),
        generate_text(30_000, 6),
        generate_text(29_000, 6),
    ]


@pytest.fixture(scope="module")
def results(spark):
    docs = with_conflicting_columns(
        documents(spark, make_near_duplicate_texts()), "size", "shingle", "component_id"
    )
    duplicate_id_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip([1, 1, 2, 2, None, 3], "bbcbbc", strict=True)
    ]
    return collect_concurrently(
        {
            "four words": partial(jaccard.similar_documents, docs, 4, 0.85),
            "given": partial(
                queries.near_duplicate_groups, spark, get_fixture_dir("sf0.01")
            ),
            "kept": partial(jaccard.drop_near_duplicates, docs),
            "repeats": partial(
                jaccard.similar_documents, create_documents_df(spark, duplicate_id_rows)
            ),
            "empty": partial(jaccard.similar_documents, documents(spark, [])),
        }
    )


def test_links_match_brute_force(results):
    assert_same_rows(
        results["four words"].result(),
        brute_force_components(make_near_duplicate_texts(), 4, "0.85"),
    )


def test_query_matches_reference_sql(results):
    assert_same_rows(
        results["given"].result(),
        run_reference_query("near_duplicate_groups", get_fixture_dir("sf0.01")),
    )


def test_deduplication_keeps_first_document_per_component_with_all_columns(results):
    expected_ids = {
        row["component_id"]
        for row in brute_force_components(make_near_duplicate_texts(), 5, "0.8")
    }
    deduplicated = sorted(
        (row["doc_id"], row["size"]) for row in results["kept"].result()
    )
    assert deduplicated == [(doc_id, "clash") for doc_id in sorted(expected_ids)]


def test_deduplicates_doc_ids_and_handles_empty_input(results):
    components = sorted(
        (row["doc_id"], row["component_id"]) for row in results["repeats"].result()
    )
    assert components == [(1, 1), (2, 1), (3, 3)]
    assert results["empty"].result() == []


def test_small_blocks_and_salted_joins_produce_same_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 9)
    monkeypatch.setattr(jaccard, "SHARD_FAMILIES", 1)
    for limit, value in [
        ("MAX_BROADCAST_ROWS", 0),
        ("MAX_BROADCAST_IDS", 0),
        ("MIN_SHARD_ROWS", 20),
    ]:
        monkeypatch.setattr(joins, limit, value)
    texts = make_near_duplicate_texts()[:-2]
    run_join = partial(jaccard.similar_documents, documents(spark, texts), 3, 0.7)
    futures = collect_concurrently(
        {"counted": run_join, "connected": partial(run_join, count_links=False)}
    )
    expected = brute_force_components(texts, 3, "0.7")
    assert_same_rows(futures["counted"].result(), expected)
    assert_same_rows(
        futures["connected"].result(),
        select_columns(expected, ["doc_id", "n_shingles", "component_id"]),
    )


def test_near_duplicate_cluster_is_connected_with_linear_link_count(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 24)
    original_multiply = jaccard._multiply
    link_counts = []

    def multiply_spy(*args):
        links = original_multiply(*args)
        link_counts.append(links.count())
        return links

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    near_duplicates_df = documents(
        spark, [f"{generate_text(80, 1)} {i}" for i in range(600)]
    )
    assert [
        row.doc_id for row in jaccard.drop_near_duplicates(near_duplicates_df).collect()
    ] == [0]
    assert sum(link_counts) <= 2 * 600


def test_group_pairs_for_hot_shingle_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SHARD_FAMILIES", 4)
    pairs_df = jaccard._pair_groups_by_shingle(
        materialize(spark.range(200).selectExpr("7L AS shingle", "id AS own"))
    )
    rows = pairs_df.selectExpr("a.own", "b.own", "spark_partition_id()").collect()
    assert len(rows) == len({row[:2] for row in rows}) == 200 * 200
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 3


def test_tile_with_one_empty_side_has_no_links():
    columns = {
        "diagonal": [False] * 2,
        "doc_id": [1, 2],
        "size": [1, 1],
        "copies": [1, 1],
        "shingles": [[5], [5]],
    }
    assert all(
        not len(
            overlaps.tile_links(pa.table({**columns, "side": [side] * 2}), Fraction(1))
        )
        for side in (0, 1)
    )


def test_sparse_and_dense_overlap_counts_sum_to_intersection_sizes(monkeypatch):
    monkeypatch.setattr(overlaps, "_DENSE_COLUMNS", 3)
    monkeypatch.setattr(overlaps, "_SPARSE_PRODUCTS", 50)
    rng = random.Random(8)
    shingle_sets = [
        {*rng.sample(range(12), 6), *rng.sample(range(-900, 900), 25)}
        for _ in range(130)
    ]
    counts = overlaps.overlap_counts(
        pa.array(map(list, shingle_sets[:60])), pa.array(map(list, shingle_sets[60:]))
    )
    assert counts.tolist() == [
        [len(a & b) for b in shingle_sets[60:]] for a in shingle_sets[:60]
    ]

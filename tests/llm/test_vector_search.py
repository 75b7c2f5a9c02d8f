"""Test exact and approximate vector search against brute-force scoring."""

import math
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest

from feltmill.llm import block_max, one_bit, queries, tables, vector_scan
from feltmill.llm.arrays import as_lists
from feltmill.llm.one_bit import OneBitCodec, nearest_by_one_bit_codes
from feltmill.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support.archive import get_fixture_dir, read_fixture_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_sql import run_reference_query

INVALID_VECTORS = [
    (20, None),
    (21, [1.0, None]),
    (22, [math.nan, 1.0]),
    (23, [-math.inf]),
    (None, [1.0]),
]


def create_vectors_df(spark, pairs):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]
    df = create_small_df(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    )
    return with_conflicting_columns(df.repartition(2), "id", "vector", "score")


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[dict]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(
                x * y for x, y in zip_longest(vectors[query_id], v, fillvalue=0)
            )
            for vec_id, v in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": scores[vec_id],
            }
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_highest_inner_products_matches_reference_query(spark):
    data_dir = get_fixture_dir("sf0.1")
    assert_same_rows(
        queries.highest_inner_products(spark, data_dir),
        run_reference_query("highest_inner_products", data_dir),
    )


def test_exact_search_handles_ties_edge_case_vectors_and_multiple_query_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_scan, "MAX_BLOCK_VALUES", 500)
    tied_vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (120, 3)).tolist(), 100)
    )
    vectors = tied_vectors | {
        1: [],
        2: [0, 0],
        3: [1],
        4: [1, 1, 1, 9],
        5: [2**30 + 1, -7],
        6: [2**30 + 3, 1],
    }
    pairs = [(vec_id, [float(x) for x in vector]) for vec_id, vector in vectors.items()]
    quantized_df = block_max.quantize(
        create_vectors_df(spark, pairs + pairs[:5] + INVALID_VECTORS), 1
    )
    assert_same_rows(
        block_max.top_k_by_block_max(quantized_df, quantized_df, 4, block_rows=3),
        brute_force_top_k(vectors, vectors, 4),
    )


def test_scores_saturate_on_int64_overflow(spark):
    quantized_df = block_max.quantize(
        create_vectors_df(spark, [(1, [1e30]), (2, [1e30]), (3, [-1e30])]), 256
    )
    results_df = block_max.top_k_by_block_max(
        quantized_df, quantized_df.filter("id = 1"), 5
    )
    assert {row.vec_id: row.score for row in results_df.collect()} == {
        2: 2**63 - 1,
        3: 1 - 2**63,
    }


def test_dissimilar_blocks_are_pruned():
    rng = np.random.default_rng(2)
    vectors = np.repeat(100 * np.eye(32, dtype=int), 64, axis=0) + rng.integers(
        -3, 4, (2048, 32)
    )
    scored_ids = []

    class TopKSpy(vector_scan.TopK):
        def offer(self, ids, scores):
            scored_ids.extend(ids)
            super().offer(ids, scores)

    top_k = TopKSpy(-1, 5, np.int64)
    index = block_max._blocks(
        pa.record_batch({"id": np.arange(2048), "vector": as_lists(vectors)}), 32, 16
    )
    block_max.search_blocks(index, vectors[:1], [top_k])
    assert top_k.scores.tolist() == sorted(vectors @ vectors[0])[:-6:-1]
    assert len(scored_ids) <= 80


def test_one_bit_search_has_high_recall_and_exact_scores(spark):
    matrix = np.array(
        read_fixture_table("sf0.1", "embeddings")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(matrix), 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    results = collect_rows(
        queries.nearest_neighbours(spark, get_fixture_dir("sf0.1")).orderBy(
            "query_id", "rank"
        )
    )
    assert len(results) == len(ground_truth)
    assert len(
        ground_truth & {(row["query_id"], row["vec_id"]) for row in results}
    ) >= 0.98 * len(ground_truth)
    assert all(
        row["score"] == pytest.approx(scores[row["query_id"], row["vec_id"]], abs=1e-12)
        for row in results
    )
    assert results == sorted(
        results, key=lambda row: (row["query_id"], -row["score"], row["vec_id"])
    )


def test_estimates_are_unbiased_and_upper_bounds_hold_and_prune():
    rng = np.random.default_rng(3)
    vectors = 5 + rng.standard_normal((4000, 64)) * rng.uniform(0.5, 2, (4000, 1))
    query = rng.standard_normal((1, 64))
    codec = OneBitCodec.around(vectors.mean(axis=0), 256, seed=0)
    codes = codec.encode(
        pa.record_batch({"id": np.arange(4000), "vector": as_lists(vectors)})
    )
    (estimates,), (upper_bounds,) = (
        next(codec.bounds(codes, query, z_score)) for z_score in (0, 1.9)
    )
    exact_scores = vectors @ query[0]
    assert np.polyfit(exact_scores, estimates, 1)[0] == pytest.approx(1, abs=0.03)
    assert 0.95 < np.mean(exact_scores <= upper_bounds) < 0.995
    assert np.mean(upper_bounds >= np.sort(exact_scores)[-20]) < 0.08


def test_shortlist_reads_only_codes_and_selects_few_candidates(
    spark, monkeypatch, capsys
):
    original_shortlist = one_bit.shortlist
    candidates = []

    def shortlist_spy(*args):
        candidates_df = original_shortlist(*args)
        candidates_df.explain()
        candidates.extend(collect_rows(candidates_df))
        return candidates_df

    monkeypatch.setattr(one_bit, "shortlist", shortlist_spy)
    vectors_df = tables.embeddings(spark, get_fixture_dir("sf0.1"))
    assert (
        nearest_by_one_bit_codes(vectors_df, vectors_df.filter("vec_id < 2"), 5).count()
        == 10
    )
    assert (
        "ReadSchema: struct<id:bigint,code:array<bigint>,scale:double,error:double>"
        in capsys.readouterr().out
    )
    assert (
        10
        <= sum(len(row["queries"]) for row in candidates)
        <= 2 * 0.12 * vectors_df.count()
    )


def test_approximate_search_handles_ties_and_edge_case_vectors(spark):
    vectors = {
        1: [1.0, 2.0],
        2: [1.0, 2.0],
        3: [1.0, 2.0],
        4: [-3.0],
        5: [0.5, 0.0, 8.0],
        6: [1e30, 1e-30],
    }
    vectors_df = create_vectors_df(
        spark,
        [*vectors.items(), (1, [1.0, 2.0]), (7, [0.0, 0.0]), (8, []), *INVALID_VECTORS],
    )
    assert_same_rows(
        nearest_by_one_bit_codes(vectors_df, vectors_df, 20),
        brute_force_top_k(vectors, vectors, 20),
    )
    duplicates_df = create_vectors_df(
        spark, [(vec_id, [0.1, 0.7]) for vec_id in range(9)]
    )
    expected = brute_force_top_k(dict.fromkeys(range(9), [0.1, 0.7]), range(9), 3)
    assert_same_rows(
        nearest_by_one_bit_codes(duplicates_df, duplicates_df, 3), expected
    )


@pytest.mark.parametrize("pairs", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, pairs):
    vectors_df = create_vectors_df(spark, pairs)
    assert nearest_by_one_bit_codes(vectors_df, vectors_df, 3).collect() == []
    assert (
        block_max.top_k_by_block_max(
            vectors_df, vectors_df, 3, "vec_id", "embedding"
        ).collect()
        == []
    )

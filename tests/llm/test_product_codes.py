"""Test product quantization against a brute-force codebook search."""

import math

import numpy as np
import pytest

from feltmill.llm import product_codes, queries
from feltmill.llm.product_codes import (
    Codebooks,
    decode_vector,
    encode_vectors,
    equal_average_search,
    fit_codebooks,
    read_codebooks,
    with_group_error,
    write_codebooks,
)
from feltmill.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support.archive import get_fixture_dir, write_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_sql import run_reference_query

MAX_INT64 = 2**63 - 1
INVALID_VECTORS = [
    (-4, None),
    (-3, [1.0, None]),
    (-2, [math.nan, 1.0]),
    (-1, [-math.inf]),
]


def create_vectors_df(spark, pairs):
    rows = [
        {"vec_id": vec_id, "embedding": vector, "label": vec_id and vec_id % 3 or None}
        for vec_id, vector in pairs
    ]
    df = create_small_df(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}
    )
    return with_conflicting_columns(
        df.repartition(3), "id", "vector", "code", "error", "key", "row"
    )


def reference_encode(
    pairs, parts: int, entries: int, rounds: int, scale: int
) -> tuple[list, list[dict]]:
    sub_dim = math.ceil(max(len(vector) for _, vector in pairs) / parts)
    quantized = [
        (
            vec_id,
            [max(min(math.floor(scale * x), MAX_INT64), ~MAX_INT64) for x in vector]
            + [0] * (parts * sub_dim - len(vector)),
        )
        for vec_id, vector in pairs
    ]
    quantized.sort(key=lambda pair: (pair[0] is None, pair))
    subspaces = [
        [vector[part * sub_dim :][:sub_dim] for _, vector in quantized]
        for part in range(parts)
    ]
    codebooks = [subvectors[:entries] for subvectors in subspaces]

    def find_nearest(subvector: list[int], codebook: list) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    for codebook, subvectors in list(zip(codebooks, subspaces)) * rounds:
        assignments = [find_nearest(subvector, codebook)[1] for subvector in subvectors]
        for index in set(assignments):
            members = [
                subvector
                for subvector, cluster in zip(subvectors, assignments)
                if cluster == index
            ]
            codebook[index] = [sum(values) // len(values) for values in zip(*members)]
    rows = []
    for row_index, (vec_id, _) in enumerate(quantized):
        distances, indexes = zip(
            *(
                find_nearest(subvectors[row_index], codebook)
                for codebook, subvectors in zip(codebooks, subspaces)
            )
        )
        rows.append(
            {
                "vec_id": vec_id,
                "code": bytes(indexes),
                "error": min(sum(distances), MAX_INT64),
            }
        )
    return codebooks, rows


def test_compressed_vectors_matches_reference_query(spark):
    data_dir = get_fixture_dir("sf0.01")
    assert_same_rows(
        queries.compressed_vectors(spark, data_dir),
        run_reference_query("compressed_vectors", data_dir),
    )


@pytest.mark.parametrize(
    "size, spread, count", [(1, 3, 9), (2, 2, 40), (4, 3, 64), (4, 90, 256), (8, 9, 1)]
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    size, spread, count
):
    subvectors, centroids = (
        np.random.default_rng(n).integers(-spread, spread, (n, size))
        for n in (2000, count)
    )
    distances = np.square(subvectors[:, None] - centroids).sum(axis=2)
    nearest, min_distances, _ = equal_average_search(subvectors, centroids)
    assert (nearest == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_search_evaluates_only_centroids_within_bound():
    subvectors, centroids = (
        np.random.default_rng(n).integers(-60, 60, (n, 4)) for n in (2000, 64)
    )
    _, min_distances, num_evaluated = equal_average_search(subvectors, centroids)
    within_bound = (
        np.square(subvectors.sum(axis=1)[:, None] - centroids.sum(axis=1))
        <= 4 * min_distances[:, None]
    )
    assert num_evaluated == within_bound.sum() < 0.6 * within_bound.size
    assert equal_average_search(
        np.array([[0, 0]]), np.array([[1, 1], [1, -1], [2, 2]])
    ) == ([0], [2], 2)


@pytest.mark.parametrize(
    "extreme", [[], [(500, [1e30, -1e30, 3e15]), (501, [-3e15, 1e30])]]
)
def test_encoding_handles_ties_edge_case_vectors_and_duplicates(
    spark, monkeypatch, extreme
):
    monkeypatch.setattr(product_codes, "PART_COMPONENTS", 60)
    tied_pairs = list(
        enumerate((np.random.default_rng(1).integers(-9, 9, (90, 5)) / 8).tolist())
    )
    pairs = [
        *tied_pairs,
        *tied_pairs[:2],
        (1, [0.3]),
        (None, [-0.01, 2.0]),
        (200, []),
        *extreme,
    ]
    vectors_df = create_vectors_df(spark, pairs + INVALID_VECTORS)
    codebooks = fit_codebooks(vectors_df, parts=3, entries=7, rounds=3, scale=4)
    expected_codebooks, expected = reference_encode(
        pairs, parts=3, entries=7, rounds=3, scale=4
    )
    assert codebooks.entries.tolist() == expected_codebooks

    for row in expected:
        group_errors = (
            other["error"]
            for other in expected
            if (other["vec_id"] or 0) % 3 == (row["vec_id"] or 0) % 3
        )
        row.update(label_error=min(sum(group_errors), MAX_INT64), key="clash")
    codes_df = with_group_error(
        encode_vectors(vectors_df, codebooks), "label", "label_error"
    )
    assert_same_rows(codes_df.select(*expected[0]), expected)


def test_fewer_vectors_than_centroids_round_trip_within_half_a_quantization_step(spark):
    vectors_df = create_vectors_df(
        spark, enumerate(np.random.default_rng(2).standard_normal((5, 32)).tolist())
    )
    codebooks = fit_codebooks(vectors_df)
    codes_df = encode_vectors(vectors_df, codebooks).selectExpr(
        "embedding", "error", "if(vec_id = 2, NULL, code) AS code"
    )
    decoded_rows = collect_rows(
        codes_df.withColumn("restored", decode_vector(codebooks))
    )
    assert (
        codebooks.entries.shape == (16, 5, 2)
        and [row["error"] for row in decoded_rows] == [0] * 5
    )
    for row in decoded_rows:
        assert row["restored"] == (
            row["code"] and pytest.approx(row["embedding"], abs=0.5 / 256)
        )


def test_invalid_codes_decode_to_null(spark):
    codebooks = Codebooks(np.array([[[0], [10]], [[20], [30]]]), scale=1)
    invalid_codes = [b"\1", None, b"", b"\0\1\0", b"\0\2"]
    expected = dict.fromkeys(invalid_codes) | {
        b"\1\0": [10.5, 20.5],
        b"\0\1": [0.5, 30.5],
    }
    codes_df = create_small_df(
        spark, [{"code": code} for code in expected], {"code": "binary"}
    ).coalesce(1)
    assert dict(codes_df.select("code", decode_vector(codebooks)).collect()) == expected
    empty_codebooks = Codebooks(np.zeros((2, 0, 1), np.int64), scale=1)
    assert dict(
        codes_df.select("code", decode_vector(empty_codebooks)).collect()
    ) == dict.fromkeys(expected)


@pytest.mark.parametrize("pairs", [[], INVALID_VECTORS])
def test_compressed_vectors_is_empty_without_valid_vectors(spark, tmp_path, pairs):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]
    write_rows(rows, "embeddings", tmp_path / "embeddings.parquet")
    assert queries.compressed_vectors(spark, str(tmp_path)).collect() == []


def test_codebooks_round_trip_and_digest_mismatch_raises(spark, tmp_path):
    codebooks = Codebooks(np.array([[[MAX_INT64, 0], [3, 4]], [[-7, 1], [0, 0]]]), 4.0)
    for name, original in {
        "full": codebooks,
        "empty": Codebooks(np.zeros((2, 0, 3), np.int64), 4.0),
    }.items():
        write_codebooks(spark, original, str(tmp_path / name))
        loaded = read_codebooks(spark, str(tmp_path / name))
        assert (
            np.array_equal(loaded.entries, original.entries)
            and loaded.scale == original.scale
        )
    new_vectors_df = create_vectors_df(spark, [(1, [0.75, 1.0, -1.75, 0.0])])
    (row,) = collect_rows(
        encode_vectors(new_vectors_df, read_codebooks(spark, str(tmp_path / "full")))
    )
    assert (row["code"], row["error"]) == (bytes([1, 0]), 1)

    (tmp_path / "altered").write_text(
        (tmp_path / "full").read_text().replace("-7", "-8")
    )
    with pytest.raises(ValueError, match="do not match their digest"):
        read_codebooks(spark, str(tmp_path / "altered"))

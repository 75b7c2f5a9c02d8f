"""Test token ids against the reference tokenizer and sequence packing against the sum-of-squares rule."""

import json
import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from feltmill.llm import queries
from feltmill.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_pieces
from feltmill.llm.token_ids import ID_TYPE, Encoder, tokenize_into_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support.archive import get_fixture_dir
from tests.support.compare import assert_same_rows, collect_rows

TOKENIZER_PATH = queries.resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
TEXT_PARTS = [*"a1' \n\u00a0<sé\u0870", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = tokenizers.Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(TOKENIZER_PATH).read_text())


def assert_contiguous(pieces: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence_pieces in sequences.values():
        *starts, end = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [
            piece["offset"] for piece in sequence_pieces
        ] == starts and end <= capacity
    return len(sequences)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(TEXT_PARTS) | st.text(max_size=2)).map("".join))
)
def test_encoder_matches_tokenizer_on_arbitrary_text(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(ids_of, texts)
    )


def test_character_classes_match_tokenizer(encoder, ids_of):
    characters = [
        chr(codepoint)
        for codepoint in [
            *range(0xD800),
            *range(0xE000, 0x10000),
            *range(0x1F000, 0x20000),
        ]
    ]
    text = "".join(f" {character}'s" for character in characters)
    assert encoder.encode(pa.array([text])).to_pylist() == [ids_of(text)]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    config = json.loads(Path(TOKENIZER_PATH).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
    texts = ["Mixed CASE", ""]
    encoded = Encoder(json.dumps(config)).encode(pa.array(texts))
    assert encoded.to_pylist() == [tokenizer.encode(text).ids for text in texts]


def test_sequences_contain_exactly_the_input_token_ids(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, *load_sample_texts(10)]
    docs_df = with_conflicting_columns(documents(spark, texts), "ids", "length")
    pieces_df = with_conflicting_columns(
        tokenize_into_chunks(docs_df.union(docs_df), TOKENIZER_PATH, 64, 0),
        "offset",
        "shard",
        "row",
    )
    packed_df = pack_pieces(pieces_df, 64, shards=11)
    packed_rows = collect_rows(packed_df)
    assert_contiguous(packed_rows, 64)
    assert {(piece["shard"], piece["row"]) for piece in packed_rows} == {
        ("clash", "clash")
    }
    assert_same_rows(
        packed_df.filter("doc_id = 16"),
        [piece for piece in packed_rows if piece["doc_id"] == 16],
    )

    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], ID_TYPE)
        for row in collect_rows(assemble_sequences(packed_df))
    }
    actual = Counter(
        (
            p["doc_id"],
            p["piece"],
            p["start"],
            *sequences[p["sequence_id"]][p["offset"] :][: p["length"]].tolist(),
        )
        for p in packed_rows
    )
    expected = Counter()
    for doc_id, text in enumerate(texts):
        ids = [*ids_of(text), 0]
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected[doc_id, piece, max(end - 64, 0), *ids[max(end - 64, 0) : end]] = 2
    assert actual == expected


def test_packing_handles_empty_input_and_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_chunks(documents(spark, []), TOKENIZER_PATH, 8, 0), 8, 1
        ).collect()
        == []
    )
    pieces_df = spark.sql(
        "VALUES (1, 0, NULL), (2, 0, 0), (3, 0, 9), (NULL, NULL, 8) t(doc_id, piece, length)"
    )
    offsets = {row.length: row.offset for row in pack_pieces(pieces_df, 8, 2).collect()}
    assert offsets == {None: None, 0: None, 9: None, 8: 0}


def test_copies_apart_separates_duplicates_with_minimal_padding(spark):
    pieces_df = spark.range(900).selectExpr(
        "id DIV 3 AS doc_id", "0 AS piece", "1 + id DIV 3 % 23 AS length"
    )
    packed_rows = collect_rows(pack_pieces(pieces_df, 64, shards=1, copies_apart=True))
    assert (
        len({(piece["doc_id"], piece["sequence_id"]) for piece in packed_rows}) == 900
    )
    assert assert_contiguous(packed_rows, 64) <= 1.02 * math.ceil(
        sum(piece["length"] for piece in packed_rows) / 64
    )


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(3)
    packer = SumOfSquaresPacker(20)
    gaps = []

    def compute_placement_cost(sequence_id: int, length: int) -> tuple[int, int]:
        counts = Counter(
            gap - length * (index == sequence_id) for index, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in counts.items() if gap), gaps[sequence_id]

    for length in (rng.randint(3, 15) for _ in range(400)):
        candidates = [index for index, gap in enumerate(gaps) if gap >= length]
        sequence_id, offset = packer.place(length)
        if candidates:
            assert compute_placement_cost(sequence_id, length) == min(
                compute_placement_cost(index, length) for index in candidates
            )
        else:
            gaps.append(20)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_packed_pieces_query_preserves_tokens_with_minimal_padding(spark, ids_of):
    pieces = collect_rows(queries.packed_pieces(spark, get_fixture_dir("sf0.001")))
    ids = [np.array([*ids_of(text), 0], ID_TYPE) for text in load_sample_texts(200)]
    assert all(
        p["ids_crc32"] == zlib.crc32(ids[p["doc_id"]][p["start"] :][: p["length"]])
        for p in pieces
    )
    assert sum(piece["length"] for piece in pieces) == sum(map(len, ids))
    assert assert_contiguous(pieces, 2048) <= 1.02 * math.ceil(
        sum(map(len, ids)) / 2048
    )

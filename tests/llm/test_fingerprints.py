"""Test fingerprints against a symbol-by-symbol reference parser. All texts are synthetic."""

import hashlib
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feltmill.llm import fingerprints, phrases, successors
from feltmill.llm.arrays import utf8_bytes
from feltmill.llm.fingerprints import BINS, MIN_PHRASE_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    load_sample_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

GOLDEN, WORD = 0x9E3779B97F4A7C15, 2**64


def mixed(value: int) -> int:
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % WORD
    value = (value ^ value >> 27) * 0x94D049BB133111EB % WORD
    return value ^ value >> 31


def reference_levels(text: str) -> list[list[tuple[int, int]]]:
    """Return the phrases at each parse level as (phrase id, byte length) pairs."""
    levels, symbols = [], [(byte, 1) for byte in text.encode()]
    while len(symbols) > bool(levels):
        runs = [
            (symbol_id, [length for _, length in run])
            for symbol_id, run in groupby(symbols, lambda symbol: symbol[0])
        ]
        labels = [symbol_id for symbol_id, _ in runs]
        for _ in range(4):
            bits = [
                0,
                *(
                    min(bit for bit in range(64) if (a ^ b) >> bit & 1)
                    for a, b in pairwise(labels)
                ),
            ]
            labels = [
                2 * bit + (label >> bit & 1)
                for bit, label in zip(bits, labels, strict=True)
            ]
        local_maxima = [
            n
            for n in range(2, len(runs) - 1)
            if labels[n - 1] < labels[n] > labels[n + 1]
        ]
        symbols = []
        for start, end in pairwise([0, *local_maxima, len(runs)]):
            terms = (
                (len(lengths) * GOLDEN + symbol_id)
                * (mixed(position * GOLDEN % WORD) | 1)
                for position, (symbol_id, lengths) in enumerate(
                    runs[start:end], start=1
                )
            )
            symbols.append(
                (
                    mixed(sum(terms) % WORD),
                    sum(sum(lengths) for _, lengths in runs[start:end]),
                )
            )
        levels.append(symbols)
    return levels


def reference_phrase_ids(text: str) -> list[int]:
    levels = reference_levels(text)
    return [
        phrase_id
        for level in levels
        for phrase_id, length in level
        if length >= MIN_PHRASE_BYTES or len(level) == 1
    ]


def plain_fingerprint(text: str | None) -> str:
    phrase_ids = reference_phrase_ids(text or "")
    bins = (
        [phrase_id // BINS for phrase_id in phrase_ids if phrase_id % BINS == bin_index]
        for bin_index in range(BINS)
    )
    return f"{phrase_ids[-1] if phrase_ids else 0:016x}" + "".join(
        f"{min(hashes) % 0xFFFF + 1 if hashes else 0:04x}" for hashes in bins
    )


def reference_similarity(left: str, right: str) -> float:
    bin_pairs = [
        (left[offset : offset + 4], right[offset : offset + 4])
        for offset in range(16, len(left), 4)
    ]
    matches = [
        left_bin == right_bin
        for left_bin, right_bin in bin_pairs
        if (left_bin, right_bin) != ("0000", "0000")
    ]
    return sum(matches) / len(matches) if matches else 1.0


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.one_of(st.text("ab", max_size=300), st.text(max_size=80)), max_size=5)
)
def test_fingerprint_matches_reference_in_any_batch(texts):
    rows = fingerprints.compute_fingerprint_matrix(pa.array(texts, pa.string()))
    assert [row.tobytes().hex() for row in rows] == [
        plain_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    "symbols", [np.arange(5000), 1 << np.arange(63), np.arange(999) * 37 % 1009 << 50]
)
def test_coin_tossing_yields_at_most_six_labels_with_distinct_neighbours(symbols):
    labels = phrases.deterministic_coin_tossing(
        symbols.astype(np.uint64), np.arange(len(symbols)) == 0
    )
    assert labels.max() <= 5 and np.diff(labels).all()


def test_inner_phrases_are_independent_of_passage_offset():
    passage = generate_text(3000, seed=1)
    texts = [
        passage,
        *(
            generate_text(50, seed)[:shift] + passage + generate_text(9, seed)
            for seed, shift in enumerate([1, 2, 7, 64])
        ),
    ]
    levels = list(phrases.parse(*utf8_bytes(pa.array(texts))))
    for level in levels[:6]:
        inner_ids = level.names[level.owners == 0][6:-4]
        assert len(inner_ids) and all(
            inner_ids.tobytes() in level.names[level.owners == n].tobytes()
            for n in range(1, 5)
        )
    assert all(
        len(upper.names) <= len(lower.names) / 2 for lower, upper in pairwise(levels)
    )


def test_similarity_approximates_phrase_jaccard_index(spark):
    text = generate_text(1500, seed=2)
    variants = [
        generate_text(1500, seed=3)[:offset] + text[offset:]
        for offset in (0, 1000, 4000, 8000, len(text))
    ]
    pairs_df = spark.createDataFrame(
        [(text, variant) for variant in variants], "one string, other string"
    )
    fingerprints_df = pairs_df.select(
        "other",
        *(
            fingerprints.fingerprint(name).alias(f"of_{name}")
            for name in pairs_df.columns
        ),
    )
    similarities_df = fingerprints_df.selectExpr("*", "binary(NULL) AS unknown").select(
        "other",
        fingerprints.fingerprint_similarity("of_one", "of_other"),
        fingerprints.fingerprint_similarity("of_one", "unknown"),
    )
    for variant, estimate, null_similarity in similarities_df.collect():
        text_ids = set(reference_phrase_ids(text))
        variant_ids = set(reference_phrase_ids(variant))
        assert (
            estimate
            == pytest.approx(
                len(text_ids & variant_ids) / len(text_ids | variant_ids), abs=0.12
            )
            and null_similarity is None
        )


def test_phrase_ids_match_reference_and_each_identifies_one_substring(spark):
    texts = [*EDGE_CASE_TEXTS, *load_sample_texts(5)]
    rows = collect_rows(
        documents(spark, texts).select(
            "text", fingerprints.hashed_phrases("text").alias("phrases")
        )
    )
    bytes_by_phrase_id = {}
    for row in rows:
        assert [
            phrase["name"] % WORD for phrase in row["phrases"]
        ] == reference_phrase_ids(row["text"] or "")
        for phrase in row["phrases"]:
            phrase_bytes = row["text"].encode()[phrase["start"] :][: phrase["length"]]
            assert (
                bytes_by_phrase_id.setdefault(phrase["name"], phrase_bytes)
                == phrase_bytes
            )
        assert not row["text"] or phrase_bytes == row["text"].encode()


@pytest.mark.parametrize(
    "texts", [[], ["alone"], [*EDGE_CASE_TEXTS, "same", "same", *load_sample_texts(20)]]
)
def test_edit_and_successor_similarities_match_reference_across_blocks(
    spark, monkeypatch, texts
):
    monkeypatch.setattr(successors, "BLOCK_ROWS", 3)
    ids = [-(2**63), *range(2**62, 2**62 + 7 * len(texts), 7)]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in zip(ids, texts)]
    dirty_rows = [
        *rows[:3],
        *({**row, "text": "\U0010ffff"} for row in rows[:1]),
        {"doc_id": None, "text": "no id"},
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + dirty_rows),
        "fingerprint",
        "next",
        "block",
        "row",
    )
    edits_df = fingerprints.fingerprint_with_next(docs).selectExpr(
        "*", "concat('> ', text, left(next.text, 9)) AS edited"
    )

    expected = []
    non_null_texts = [text or "" for text in texts]
    for doc_id, text, next_text in zip(
        ids, non_null_texts, non_null_texts[1:] + non_null_texts[:1]
    ):
        edited = f"> {text}{next_text[:9]}"
        original_fp, edited_fp, next_fp = map(
            plain_fingerprint, (text, edited, next_text)
        )
        expected.append(
            {
                "doc_id": doc_id,
                "n_chars": len(text),
                "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            }
            | {"fingerprint": original_fp, "edited_fingerprint": edited_fp}
            | {
                "near_edited": reference_similarity(original_fp, edited_fp),
                "near_next": reference_similarity(original_fp, next_fp),
            }
        )
    assert_same_rows(fingerprints.compare_edits(edits_df, "edited"), expected)


def test_last_character_of_long_text_affects_fingerprint(spark):
    text = generate_text(300_000, seed=5)
    fingerprints_df = documents(spark, [text, text + "!", text]).select(
        "doc_id", fingerprints.fingerprint("text")
    )
    original_fp, extended_fp, duplicate_fp = (
        row[1].hex() for row in sorted(fingerprints_df.collect())
    )
    assert (
        original_fp == duplicate_fp != extended_fp
        and reference_similarity(original_fp, extended_fp) > 0.95
    )

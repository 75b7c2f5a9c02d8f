"""Test token counts against the ``tokenizers`` and SentencePiece unigram implementations."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from feltmill.llm import queries, token_counts
from feltmill.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support.archive import get_fixture_dir

MODEL_PATH = queries.resolve_tokenizer_path(queries.SCORED_VOCABULARY)

# The piece types of a SentencePiece model.
NORMAL, UNKNOWN = 1, 2


@pytest.fixture(scope="module")
def tokenized():
    """Return a full-text token counter using a ``tokenizers`` unigram model with the same pieces and scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
    ids = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_byte(i))
    ]
    # Rename the unknown piece to a sentinel absent from all texts, since the library would also match it literally.
    vocabulary = [
        ("\ufffe" if model.is_unknown(i) else model.id_to_piece(i), model.get_score(i))
        for i in ids
    ]
    unigram = tokenizers.models.Unigram(vocabulary, unk_id=0, byte_fallback=False)
    return lambda text: sum(
        len(token.value.encode()) if token.id == 0 else 1
        for token in unigram.tokenize(model.normalize(text or ""))
    )


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model with the given pieces and scores as a protocol buffer."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    return serialize_piece("<unk>", 0, UNKNOWN) + b"".join(
        serialize_piece(text, score, NORMAL) for text, score in scores.items()
    )


def test_counts_match_unigram_tokenizer(spark, tokenized):
    texts = [*EDGE_CASE_TEXTS, *load_sample_texts(40), " ".join(load_sample_texts(200))]
    docs_df = with_conflicting_columns(documents(spark, texts), "n_tokens", "other")
    rows = (
        count_tokens(docs_df.union(docs_df), MODEL_PATH)
        .select("doc_id", "n_tokens", "other")
        .collect()
    )
    assert sorted(map(tuple, rows)) == sorted(
        [(doc_id, tokenized(text), "clash") for doc_id, text in enumerate(texts)] * 2
    )
    assert count_tokens(documents(spark, []), MODEL_PATH).collect() == []


def test_token_counts_query_covers_every_document(spark, tokenized):
    counts = dict(queries.token_counts(spark, get_fixture_dir("sf0.001")).collect())
    assert counts == {
        doc_id: tokenized(text) for doc_id, text in enumerate(load_sample_texts(200))
    }


def test_counts_are_correct_under_frequent_cache_eviction(tokenized, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_BYTES", 5000)
    counter = UnigramCounter(Path(MODEL_PATH).read_bytes())
    assert [
        counter.count(pa.array([text]))[0] for text in load_sample_texts(20)
    ] == list(map(tokenized, load_sample_texts(20)))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4),
        st.integers(-4, -1),
        min_size=1,
        max_size=14,
    ),
    st.lists(st.text("abc ", max_size=25), min_size=1, max_size=8),
)
def test_counts_match_sentencepiece_for_ties_unknown_runs_and_cross_word_pieces(
    scores, texts
):
    model = build_unigram_model(scores)
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(
        texts, num_threads=1
    )
    assert UnigramCounter(model).count(pa.array(texts)).tolist() == list(
        map(len, expected)
    )

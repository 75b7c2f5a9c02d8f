"""Test the network's gradients against finite differences and its accuracy on held-out documents."""

import zlib
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from feltmill.llm import gru, queries, tables
from feltmill.llm.language import (
    WINDOW_BYTES,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import create_documents_df, documents, with_conflicting_columns
from tests.support.archive import get_fixture_dir, read_fixture_table
from tests.support.compare import collect_rows


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.ByteGru(
        *(3 * weights.astype(float) for weights in gru.ByteGru.untrained(3, 4, rng))
    )
    windows = rng.integers(0, 6, (5, 9))
    classes = np.array([0, 1, 2, 1, 0])
    windows[0, 6:] = gru.PADDING

    def compute_loss() -> float:
        return -np.log(
            network.label(windows)[:, classes, range(5)][windows.T != gru.PADDING]
        ).mean()

    for weights, gradient in zip(
        network, network.gradient(windows, classes), strict=True
    ):
        step = 1e-6 * rng.standard_normal(weights.shape)
        baseline_loss = compute_loss()
        weights += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step


def reference_probabilities(network: gru.ByteGru, text: str) -> np.ndarray:
    """Compute class probabilities one byte at a time and return their mean over the text."""

    def compute_hidden_states(symbols: list[int], direction: int) -> list[np.ndarray]:
        states = [np.zeros(network.inputs.shape[-1])]
        for symbol in symbols:
            input_proj = network.inputs[:, direction * gru.VOCAB_SIZE + symbol]
            hidden_proj = states[-1] @ network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            states.append(
                update * states[-1]
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    byte_probabilities = []
    for window in batched(text.encode(), WINDOW_BYTES):
        padded = [*window] + [gru.PADDING] * (WINDOW_BYTES - len(window))
        for _, forward_state, backward_state in zip(
            window,
            compute_hidden_states(padded, 0),
            compute_hidden_states(padded[::-1], 1)[::-1],
        ):
            exp_logits = np.exp(
                network.outputs[0] @ forward_state
                + network.outputs[1] @ backward_state
                + network.bias[:, 0]
            )
            byte_probabilities.append(exp_logits / exp_logits.sum())
    return (
        np.mean(byte_probabilities, axis=0)
        if byte_probabilities
        else np.zeros(len(network.bias))
    )


def test_batched_probabilities_match_reference():
    network = gru.ByteGru(
        *(
            5 * weights
            for weights in gru.ByteGru.untrained(3, 4, np.random.default_rng(1))
        )
    )
    texts = [
        "a",
        "",
        "é🙂" * 30,
        "x" * WINDOW_BYTES,
        "the quick brown fox " * 7,
        "y" * (WINDOW_BYTES + 1),
    ]
    probabilities = LanguageModel(("a", "b", "c"), network).probabilities(
        pa.array(texts)
    )
    assert probabilities == pytest.approx(
        np.array([reference_probabilities(network, text) for text in texts]), abs=1e-4
    )


def test_ties_resolve_to_first_listed_language(spark):
    zero_network = gru.ByteGru(
        *map(np.zeros_like, gru.ByteGru.untrained(2, 4, np.random.default_rng(0)))
    )
    (row,) = identify_languages(
        documents(spark, ["words"]), LanguageModel(("z", "a"), zero_network)
    ).collect()
    assert (row.lang_pred, row.score) == ("z", 0.5)


def test_training_covers_all_labelled_languages_or_rejects_sample_size(spark):
    docs = create_documents_df(
        spark,
        [{"text": f"text {n} " * (1 + n % 40), "lang": f"l{n}"} for n in range(300)],
    )
    assert (
        len(set(fit_language_model(docs, sample_windows=300, steps=1).languages)) == 300
    )
    with pytest.raises(ValueError, match="300 labelled languages"):
        fit_language_model(docs, sample_windows=299)


def test_predicts_language_of_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_fixture_table("sf0.01", "documents").to_pylist()
    }
    predictions = collect_rows(
        queries.predicted_languages(spark, get_fixture_dir("sf0.01"))
    )
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    fixture_rows = read_fixture_table("sf0.001", "documents").to_pylist()
    english, german = (
        " ".join(row["text"] for row in fixture_rows if row["lang"] == lang)
        for lang in ("en", "de")
    )
    model = fit_language_model(
        tables.documents(spark, get_fixture_dir("sf0.001")), steps=120
    )
    texts = [None, "", "12 + 3 🙂", english[:20_000] + german[:30_000] * 20]
    docs = with_conflicting_columns(documents(spark, texts), "score", "bytes")
    rows = sorted(
        collect_rows(identify_languages(docs.union(docs), model)),
        key=lambda row: row["doc_id"],
    )
    assert [(row["lang_pred"], row["score"]) for row in rows[:6]] == [("und", 0)] * 6
    assert rows[6] == rows[7] and (rows[6]["lang_pred"], rows[6]["bytes"]) == (
        "de",
        "clash",
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_training_ignores_row_order_and_duplicates_and_requires_labels(spark):
    pairs = [("aaa", "a"), ("bbb", "b"), ("c", None), (None, "d"), ("", "e")]
    rows = [{"text": text, "lang": lang} for text, lang in pairs]
    first_model, second_model = (
        fit_language_model(create_documents_df(spark, training_rows), steps=3)
        for training_rows in (rows, rows[::-1] * 2)
    )
    assert first_model.languages == second_model.languages and set(
        first_model.languages
    ) == {"a", "b"}
    assert all(map(np.array_equal, first_model.network, second_model.network))

    unlabelled_df = documents(spark, ["words"])
    (row,) = identify_languages(
        unlabelled_df, fit_language_model(unlabelled_df)
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)

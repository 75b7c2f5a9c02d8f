"""Language identification with a byte-level recurrent network (based on Kocmi and Bojar, 2017).

Each text is split into windows and the network classifies every byte. Document probabilities are the
mean over all bytes, so a multilingual text scores each language in proportion to its share of the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, inline, lit, when

from feltmill.llm import gru
from feltmill.llm.arrays import iter_chunks, concat_ranges, utf8_bytes
from feltmill.sources.scratch import materialize_with_count

# The ISO 639 code for a language that cannot be determined.
UNDETERMINED = "und"

WINDOW_BYTES = 64

# Windows per inference batch: large enough to amortize NumPy call overhead, small enough for the CPU cache.
# With many languages the batch shrinks so that windows * languages stays within _LABELS_AT_ONCE.
_WINDOWS_AT_ONCE, _LABELS_AT_ONCE = 1024, 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the network that classifies them. Both are empty if the model is untrained."""

    languages: tuple[str, ...] = ()
    network: gru.ByteGru | None = None

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Return each text's language probabilities averaged over its bytes, or zeros for an empty text."""
        windows, text_indices = _split_into_windows(*utf8_bytes(texts))
        sums = np.zeros((len(texts), len(self.languages)))
        batch_size = max(
            1, min(_WINDOWS_AT_ONCE, _LABELS_AT_ONCE // len(self.languages))
        )
        for start in range(0, len(windows), batch_size):
            batch = slice(start, start + batch_size)
            is_text = (windows[batch].T != gru.PADDING).astype(np.float32, order="C")
            np.add.at(
                sums,
                text_indices[batch],
                np.einsum("pcw,pw->wc", self.network.label(windows[batch]), is_text),
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def fit_language_model(
    labelled_docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_windows: int = 20_000,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on at most ``sample_windows`` windows sampled from anywhere in the labelled texts.

    Sampling is stratified: every language gets an equal quota and at least one window. Raises ``ValueError``
    if there are more languages than ``sample_windows``. A ``hidden_size`` of 8 per direction is enough for a
    handful of languages; increase it and ``steps`` for more. Rows with a null language or a null or empty
    text are skipped, and an untrained model is returned if none remain. Sampling depends only on row content,
    so it is deterministic and duplicate texts are sampled once.
    """
    texts = (
        labelled_docs.select(
            col(language).cast("string").alias("lang"),
            col(text).cast("binary").alias("bytes"),
        )
        .filter("lang IS NOT NULL AND length(bytes) > 0")
        .selectExpr(
            "*", f"CAST(ceil(length(bytes) / {WINDOW_BYTES}) AS int) AS windows"
        )
        .selectExpr("*", f"xxhash64({seed}, bytes) AS content")
    )
    distinct_texts = texts.select("lang", "windows", "content").distinct()
    language_totals, num_languages = materialize_with_count(
        distinct_texts.groupBy("lang").agg(
            F.sum("windows").alias("total"), F.min("content").alias("first")
        )
    )
    if not num_languages:
        return LanguageModel()
    if num_languages > sample_windows:
        raise ValueError(
            f"{num_languages} labelled languages need sample_windows of at least that"
        )

    # One window per language gets the lowest sampling key (-1), which guarantees that it is sampled.
    sample_key = f"if(content = first AND at = 0, -1, shiftrightunsigned(xxhash64(content, at), 11) / {2**53}D * total)"
    quota = sample_windows // num_languages
    sample = (
        texts.join(broadcast(language_totals), "lang")
        .selectExpr(
            "*",
            f"explode(filter(sequence(0, windows - 1), at -> {sample_key} < {quota})) AS at",
        )
        .selectExpr(
            f"{sample_key} AS draw",
            "lang",
            f"substring(bytes, at * {WINDOW_BYTES} + 1, {WINDOW_BYTES}) AS bytes",
        )
        .distinct()
        .orderBy("draw", "lang")
        .limit(sample_windows)
        .toArrow()
    )
    encoded_labels = sample["lang"].combine_chunks().dictionary_encode()
    windows, _ = _split_into_windows(
        *utf8_bytes(sample["bytes"].combine_chunks().cast(pa.binary()))
    )
    network = gru.train(
        windows, encoded_labels.indices.to_numpy(), hidden_size, steps, seed
    )
    return LanguageModel(tuple(encoded_labels.dictionary.to_pylist()), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred`` and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model is untrained.
    Ties go to the language listed first in the model. All rows are kept, including duplicates, and existing
    ``lang_pred`` and ``score`` columns are replaced. Empty input produces no rows. No shuffle is required.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    @arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        probabilities = np.concatenate(
            [model.probabilities(chunk) for chunk in iter_chunks(texts)]
        )
        score = probabilities.max(axis=1)
        labels = pa.array([UNDETERMINED, *model.languages]).take(
            (probabilities.argmax(axis=1) + 1) * (score > 0)
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )

    # Wrap the UDF in a generator so it is evaluated once, however many filters and columns use its output.
    prediction = inline(array(predict_udf(when(col(text).rlike(r"\p{L}"), col(text)))))
    return docs.drop("lang_pred", "score").select("*", prediction)


def _split_into_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts' bytes into padded windows, returning the windows and each one's source text index."""
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(lengths)), window_counts)
    remaining_bytes = (
        lengths[text_indices]
        - concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
    )
    windows = np.full((len(text_indices), WINDOW_BYTES), gru.PADDING, np.int16)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return windows, text_indices

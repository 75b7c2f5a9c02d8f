"""PII detection and redaction using weak supervision (based on Ratner et al., 2016).

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Expectation-
maximisation (EM) uses their agreement to estimate each labeler's accuracy per PII kind, which yields a
probabilistic label for each candidate. A logistic regression classifier is trained on these labels. It
uses only shape and context features, not the votes, so it learns corpus-specific cues and detects spans
that the labelers miss. A span's final odds are the product of the classifier odds and the vote odds.

There are fewer than 8,000 (kind, votes) combinations, so EM runs on aggregated counts over all spans.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8

from feltmill.functions.sql import add_columns
from feltmill.llm.arrays import as_matrix, iter_chunks
from feltmill.llm.pii_features import NUM_FEATURE_BUCKETS, extract_features
from feltmill.llm.pii_labelers import LABELERS, Mention, apply_labelers
from feltmill.llm.pii_patterns import KINDS, Span, find_base_spans, find_candidate_spans
from feltmill.operators.firsts import top_n_per_key
from feltmill.sources.scratch import materialize

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)

_SPAN_COUNT_FIELDS = {
    "kind": pa.string(),
    "votes": pa.list_(pa.int8()),
    "features": pa.list_(pa.int16()),
    "spans": pa.int64(),
}

# A labeler's prior is weighted by a fixed pseudo-count plus a fraction of the votes it casts. The
# fraction keeps two labelers that only overlap with each other identifiable at any corpus size.
_PRIOR_VOTES, _PRIOR_SHARE = 10, 0.2

# Labelers are assumed to be better than chance, but never perfect.
_ACCURACY_RANGE = (0.55, 0.995)

# Approximate training sample size per stratum. Stratifying avoids ranking a whole kind in a single task.
_STRATUM_SPANS = 50

_EM_STEPS, _DESCENT_STEPS, _RIDGE = 100, 300, 1.0


@dataclass(frozen=True)
class PiiModel:
    """Labeler accuracies and classifier weights for each PII kind that has candidates in the corpus."""

    accuracies: dict[str, np.ndarray]
    weights: dict[str, np.ndarray]

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return base spans and accepted candidates as (kind, start, end, base), sorted by start and kind."""
        base_spans, candidates = _scan(text)
        pii_spans = [(*span, True) for span in base_spans] + [
            (*span, False) for span in candidates if self._accepts(text, span)
        ]
        return sorted(
            pii_spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2])
        )

    def redacted(self, text: str) -> str:
        """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``, merging overlapping spans."""
        parts, cursor = [], 0
        for kind, start, end, _ in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _accepts(self, text: str, span: Span) -> bool:
        mention = Mention.of(text, span)
        logit = (
            self.weights[span.kind].take(extract_features(mention)).sum()
            if span.kind in self.weights
            else 0
        )
        return (
            logit
            + apply_labelers(mention)
            @ _log_odds(self.accuracies.get(span.kind, _prior_accuracies()))
            > 0
        )


def fit_pii_model(
    docs: DataFrame, text_column: str = "text", max_samples: int = 20_000
) -> PiiModel:
    """Fit a PII model on the full text of every document.

    For each kind, the classifier is trained on a hash-based sample of at most ``max_samples`` distinct
    (votes, features) pairs. Kinds with no spans, as in an empty table, fall back to the labeler priors.
    """

    def count_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mentions = (
                Mention.of(text, span)
                for text in _iter_texts(batch[0])
                for spans in _scan(text)
                for span in spans
            )
            counts = Counter(
                (mention.kind, apply_labelers(mention), extract_features(mention))
                for mention in mentions
            )
            rows = pa.array(
                [(*key, count) for key, count in counts.items()],
                pa.struct(_SPAN_COUNT_FIELDS),
            )
            yield pa.RecordBatch.from_struct_array(rows)

    schema = "kind string, votes array<tinyint>, features array<smallint>, spans bigint"
    span_counts = docs.select(make_valid_utf8(text_column)).mapInArrow(
        count_spans, schema
    )
    span_counts = materialize(
        span_counts.groupBy("kind", "votes", "features").agg(
            F.sum("spans").alias("spans")
        )
    )
    vote_counts = sorted(span_counts.groupBy("kind", "votes").sum("spans").collect())
    num_strata = math.ceil(max_samples / _STRATUM_SPANS)
    stratified = add_columns(
        add_columns(span_counts, draw="xxhash64(votes, features)"),
        stratum=f"pmod(draw, {num_strata})",
    )
    sample = top_n_per_key(
        stratified, ["kind", "stratum"], ["draw"], max_samples // num_strata, "place"
    ).toArrow()

    model = PiiModel({}, {})
    for kind in {row.kind for row in vote_counts}:
        votes, counts = map(
            np.array,
            zip(*(row[1:] for row in vote_counts if row.kind == kind), strict=True),
        )
        accuracies = model.accuracies[kind] = estimate_accuracies(
            votes, counts, _prior_accuracies()
        )
        kind_sample = sample.filter(pc.field("kind") == kind).sort_by("draw")
        soft_labels = _label_probabilities(
            as_matrix(kind_sample["votes"].combine_chunks(), len(LABELERS)), accuracies
        )
        features = (
            pc.list_flatten(kind_sample["features"])
            .to_numpy()
            .reshape(len(kind_sample), -1)
            .astype(np.intp)
        )
        model.weights[kind] = _fit_logistic_regression(
            features, soft_labels, kind_sample["spans"].to_numpy()
        )
    return model


def find_pii(
    docs: DataFrame,
    model: PiiModel,
    text_column: str = "text",
    output_column: str = "pii",
) -> DataFrame:
    """Add a :data:`SPANS_TYPE` column with the PII spans found in each document's full text.

    Offsets are in code points, end-exclusive. Spans are sorted by start, then kind, and always include
    base pattern matches. Null or empty texts have no spans. All rows are preserved, including duplicates,
    and an existing ``output_column`` is replaced. Empty input produces empty output.
    """

    @arrow_udf(SPANS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.spans(text) for text in _iter_texts(texts)], _SPANS_ARROW_TYPE
        )

    return docs.withColumn(output_column, detect_spans(make_valid_utf8(text_column)))


def redact_pii(
    docs: DataFrame, model: PiiModel, text_column: str = "text"
) -> DataFrame:
    """Replace the spans detected by :func:`find_pii` with placeholders. Null texts stay null."""

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        pairs = ((text, model.redacted(text)) for text in _iter_texts(texts))
        return pa.array(
            [
                None if redacted == original else redacted
                for original, redacted in pairs
            ],
            pa.string(),
        )

    return docs.withColumn(
        text_column, coalesce(redact_or_null(make_valid_utf8(text_column)), text_column)
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation over vote patterns and their counts."""
    num_votes = counts @ np.abs(votes)
    pseudo_counts = _PRIOR_VOTES + _PRIOR_SHARE * num_votes
    accuracies = priors
    for _ in range(_EM_STEPS):
        pii_probs = _label_probabilities(votes, accuracies)
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        accuracies = np.clip(
            (expected_correct + pseudo_counts * priors) / (num_votes + pseudo_counts),
            *_ACCURACY_RANGE,
        )
    return accuracies


def _label_probabilities(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return _logistic(votes @ _log_odds(accuracies))


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit one weight per feature bucket using accelerated gradient descent.

    Each bucket's step size comes from a bound on its curvature. Sample weights scale with label confidence
    and only logarithmically with span count, so neither unlabelled spans nor boilerplate dominate the loss.
    """
    sample_weights = (1 + np.log(counts)) * np.abs(2 * targets - 1)
    num_features = features.shape[1]

    def sum_by_bucket(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(values, num_features), NUM_FEATURE_BUCKETS
        )

    curvature = sum_by_bucket(sample_weights) * num_features / 4 + _RIDGE
    weights = lookahead = np.zeros(NUM_FEATURE_BUCKETS)
    for step in range(_DESCENT_STEPS):
        gradient = (
            sum_by_bucket(
                sample_weights * (_logistic(lookahead[features].sum(axis=1)) - targets)
            )
            + _RIDGE * lookahead
        )
        weights, prev_weights = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights.astype(np.float32)


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _prior_accuracies() -> np.ndarray:
    return np.array([labeler.prior_accuracy for labeler in LABELERS])


def _scan(text: str) -> tuple[list[Span], list[Span]]:
    """Return the base spans and the candidate spans not fully covered by them."""
    base_spans = find_base_spans(text)
    candidates = list(find_candidate_spans(text))
    if not base_spans:
        return base_spans, candidates
    coverage_mask = bytearray(len(text))
    for _, start, end in base_spans:
        coverage_mask[start:end] = b"\1" * (end - start)
    return base_spans, [
        span for span in candidates if 0 in coverage_mask[span.start : span.end]
    ]


def _iter_texts(texts: pa.Array) -> Iterator[str]:
    for chunk in iter_chunks(texts):
        yield from chunk.to_pylist()

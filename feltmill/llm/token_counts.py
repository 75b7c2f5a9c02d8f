"""Count tokens for a unigram vocabulary without materializing the tokens.

A unigram tokenizer picks the segmentation whose pieces have the highest total score. An
Aho-Corasick automaton finds vocabulary matches ordered by end position, and a Viterbi pass tracks
only the best score and its token count at each position, so no backpointers are needed.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from feltmill.llm.arrays import (
    WordCache,
    lengths_to_offsets,
    iter_chunks,
    concat_ranges,
    strings_from_offsets,
    utf8_bytes,
)

# SentencePiece's whitespace marker, and its unknown-character penalty relative to the lowest piece score.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

# Maximum size of the per-word token count cache.
CACHE_BYTES = 32 << 20

# The highest code points that UTF-8 encodes in one, two and three bytes.
_UTF8_CODE_POINT_LIMITS = np.array([0x7F, 0x7FF, 0xFFFF])


def count_tokens(
    docs: DataFrame, model_path: str, text: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """Add a column with the token count of each full text, using the SentencePiece model at ``model_path``.

    The model provides the normalizer, pieces and scores. For a unigram model the counts match the
    tokenizer exactly; for other model types, they match a unigram tokenizer with the same vocabulary.

    Null or empty text has 0 tokens. All rows are preserved, including duplicates, and an existing
    ``output`` column is replaced. Empty input returns an empty result. No shuffle is required.
    """
    model_proto = Path(model_path).read_bytes()

    @arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = UnigramCounter(model_proto)
        for texts in batches:
            yield pa.array(
                np.concatenate([counter.count(chunk) for chunk in iter_chunks(texts)])
            )

    return docs.withColumn(output, token_count(make_valid_utf8(text)))


class UnigramCounter:
    """Token counter for a single SentencePiece model."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in reserved_checks)]
        pieces = [
            piece.replace(SPACE, " ") for piece in processor.id_to_piece(regular_ids)
        ]
        scores = processor.get_score(regular_ids)

        self._automaton = ahocorasick.Automaton()
        for piece_index, piece in enumerate(pieces):
            self._automaton.add_word(piece, piece_index)
        self._automaton.make_automaton()
        self._unknown = len(pieces)
        self._lengths = np.array([*map(len, pieces), 1], np.int32)
        self._scores = np.array([*scores, min(scores) - UNKNOWN_PENALTY])
        self._byte_fallback = any(map(processor.is_byte, ids))
        self._tokens_span_words = " " not in pieces or any(
            " " in piece.lstrip(" ") for piece in pieces
        )
        self._word_counts = WordCache(self._viterbi, pa.int32(), CACHE_BYTES)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return each text's token count. Words are counted independently unless tokens can span words."""
        normalized = [
            self._model.normalize(text).replace(SPACE, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = utf8_bytes(pa.array(normalized, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._tokens_span_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        counts = self._word_counts(strings_from_offsets(data, boundaries)).to_numpy()
        return np.diff(lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)])

    def _viterbi(self, words: pa.StringArray) -> pa.Array:
        """Count the tokens on each word's best path. Vectorized across words, one character per step.

        Ties at a position go to the path with the longest last piece, because the tokenizer
        visits that path first and replaces it only on a strictly higher score.
        """
        # Concatenate the words, each preceded by a separator that represents its empty prefix.
        joined = "\0" + "\0".join(words.to_pylist())
        sizes = pc.utf8_length(words).to_numpy() + 1
        depth = concat_ranges(np.zeros_like(sizes), sizes).astype(
            np.min_scalar_type(sizes.max())
        )
        all_ends, all_pieces = self._matches(joined, depth)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)

        best_scores = np.where(depth == 0, 0.0, -np.inf)
        best_matches = np.full(len(joined), len(all_ends))
        token_counts = np.zeros(len(joined), np.int32)
        ends_with_unknown = np.zeros(len(joined), bool)
        for lo, hi in pairwise(
            lengths_to_offsets(np.bincount(depth[all_ends])[1:]).tolist()
        ):
            ends, pieces = all_ends[lo:hi], all_pieces[lo:hi]
            starts = ends - self._lengths[pieces]
            scores = best_scores[starts] + self._scores[pieces]
            np.maximum.at(best_scores, ends, scores)
            tied = np.flatnonzero(scores == best_scores[ends])
            np.minimum.at(best_matches, ends[tied], tied)
            selected = tied[best_matches[ends[tied]] == tied]
            token_counts[ends[selected]] = token_counts[starts[selected]] + 1
            unknown_ends = ends[selected[pieces[selected] == self._unknown]]
            if self._byte_fallback:
                token_counts[unknown_ends] += np.searchsorted(
                    _UTF8_CODE_POINT_LIMITS, code_points[unknown_ends]
                )
            else:
                # Consecutive unknown characters count as a single token.
                token_counts[unknown_ends] -= ends_with_unknown[unknown_ends - 1]
                ends_with_unknown[unknown_ends] = True
        return pa.array(token_counts[np.cumsum(sizes) - 1])

    def _matches(self, joined: str, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and piece of each within-word match, ordered by depth, then longest first."""
        ends, pieces = (
            np.fromiter(chain.from_iterable(self._automaton.iter(joined)), np.int32)
            .reshape(-1, 2)
            .T
        )
        lengths = self._lengths[pieces]
        is_within_word = lengths <= depth[ends]
        is_unknown = depth > 0
        is_unknown[ends[lengths == 1]] = False
        ends = np.concatenate([ends[is_within_word], np.flatnonzero(is_unknown)])
        pieces = np.concatenate(
            [pieces[is_within_word], np.full(is_unknown.sum(), self._unknown)]
        )
        order = np.argsort(depth[ends], kind="stable")
        return ends[order], pieces[order]

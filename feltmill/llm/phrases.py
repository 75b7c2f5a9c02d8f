"""Locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997), vectorized over batches of texts.

Each level run-length encodes its symbols and splits the result into phrases. Phrase boundaries come from
deterministic coin tossing (Cole and Vishkin, 1986) and depend on at most the five preceding symbols and the
following one. Each phrase is identified by a hash of its symbols, which becomes a symbol at the next level.
Equal substrings therefore get equal hashes at every level regardless of position, except for a few at their
ends. The same locality lets a long text be parsed in windows, carrying over a few symbols per level.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

# Four rounds reduce 64-bit hashes to six labels, whose local maxima are at most ten positions apart.
_COIN_TOSS_ROUNDS = 4
MAX_PHRASE_SYMBOLS = 12

# Number of preceding runs a phrase boundary depends on: one per round, plus one to compare the labels.
_CONTEXT = _COIN_TOSS_ROUNDS + 1

# SplitMix64 multipliers.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Level(NamedTuple):
    """One level's phrases in order: text index, byte offset, length, hash, and whether each spans its whole text."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    names: np.ndarray
    is_whole: np.ndarray


def parse(data: np.ndarray, offsets: np.ndarray) -> Iterator[Level]:
    """Yield the parse levels of concatenated texts, bottom-up. A text is finished once it is a single phrase."""
    active_texts = np.flatnonzero(np.diff(offsets))
    symbols = data
    positions = None
    is_text_start = np.zeros(len(data), bool)
    is_text_start[offsets[active_texts]] = True
    while len(active_texts):
        is_run_start = is_text_start.copy()
        is_run_start[1:] |= symbols[1:] != symbols[:-1]
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(symbols)).view(np.uint64)
        symbols = symbols[run_starts]
        is_text_start = is_text_start[run_starts]

        boundaries = np.flatnonzero(
            _mark_phrase_starts(
                deterministic_coin_tossing(symbols, is_text_start), is_text_start
            )
        )
        hashes = _names(run_lengths * _GOLDEN + symbols, boundaries)
        is_text_start = is_text_start[boundaries]
        positions = (
            run_starts[boundaries]
            if positions is None
            else positions[run_starts[boundaries]]
        )
        text_indices = active_texts[np.cumsum(is_text_start) - 1]
        is_text_end = np.append(is_text_start[1:], True)
        ends = np.append(positions[1:], 0)
        ends[is_text_end] = offsets[active_texts + 1]
        is_whole = is_text_start & is_text_end
        yield Level(
            text_indices,
            positions - offsets[text_indices],
            ends - positions,
            hashes,
            is_whole,
        )

        active_texts = active_texts[~is_whole[is_text_start]]
        symbols = hashes[~is_whole]
        positions = positions[~is_whole]
        is_text_start = is_text_start[~is_whole]


def parse_in_windows(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[Level]:
    """Yield the same phrases as :func:`parse`, processing long texts ``window_size`` bytes at a time."""
    is_long = np.diff(offsets) > window_size
    long_indices = np.flatnonzero(is_long)
    for start, end in pairwise(
        np.unique([0, *long_indices, *long_indices + 1, len(is_long)])
    ):
        chunk = data[offsets[start] : offsets[end]]
        chunk_offsets = offsets[start : end + 1] - offsets[start]
        for level in (
            _parse_long(chunk, window_size)
            if is_long[start]
            else parse(chunk, chunk_offsets)
        ):
            yield level._replace(owners=level.owners + start)


def _parse_long(text: np.ndarray, window_size: int) -> Iterator[Level]:
    pending = defaultdict(_PendingRuns)
    for start in range(0, len(text), window_size):
        end = min(start + window_size, len(text))
        symbols = text[start:end]
        positions = np.arange(start, end)
        for level in count():
            symbols, positions, lengths = pending[level].extend(
                symbols, positions, end if end == len(text) else None
            )
            is_whole = lengths == len(text)
            yield Level(np.zeros_like(positions), positions, lengths, symbols, is_whole)
            if not len(symbols) or is_whole[0]:
                break


class _PendingRuns:
    """Buffer for the runs of one level's incomplete phrase, plus the preceding runs its end boundary may depend on."""

    def __init__(self) -> None:
        self._runs = (
            np.empty(0, np.uint8),
            np.empty(0, np.uint64),
            np.empty(0, np.int64),
        )
        self._earlier = 0

    def extend(
        self, symbols: np.ndarray, positions: np.ndarray, text_end: int | None
    ) -> tuple[np.ndarray, ...]:
        """Append symbols and return completed phrases' hashes, starts and lengths. Flush if ``text_end`` is given."""
        new_runs = (symbols, np.ones(len(symbols), np.uint64), positions)
        symbols, run_lengths, positions = map(
            np.concatenate, zip(self._runs, new_runs, strict=True)
        )
        run_starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        symbols, run_lengths, positions = (
            symbols[run_starts],
            np.add.reduceat(run_lengths, run_starts),
            positions[run_starts],
        )

        is_phrase_start = _mark_phrase_starts(
            deterministic_coin_tossing(symbols, run_starts == 0), run_starts == 0
        )
        is_phrase_start[: self._earlier], is_phrase_start[self._earlier] = False, True
        boundaries = np.flatnonzero(is_phrase_start)
        hashes = _names(
            (run_lengths * _GOLDEN + symbols)[self._earlier :],
            boundaries - self._earlier,
        )
        starts = positions[boundaries]
        if text_end is not None:
            return hashes, starts, np.diff(starts, append=text_end)
        self._earlier = min(boundaries[-1], _CONTEXT)
        self._runs = tuple(
            array[boundaries[-1] - self._earlier :].copy()
            for array in (symbols, run_lengths, positions)
        )
        return hashes[:-1], starts[:-1], np.diff(starts)


def deterministic_coin_tossing(
    symbols: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return labels from 0 to 5 such that adjacent labels differ. Adjacent input symbols must be distinct.

    Each round replaces a label with the index and value of the lowest bit in which it differs from its predecessor.
    """
    labels = symbols
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0).view(
            np.uint8
        )
    return labels


def _mark_phrase_starts(labels: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Mark text starts and local maxima, skipping maxima that would isolate one symbol at either end of a text."""
    is_phrase_start = is_text_start.copy()
    is_phrase_start[1:-1] |= (
        (labels[1:-1] > np.maximum(labels[:-2], labels[2:]))
        & ~is_text_start[:-2]
        & ~is_text_start[2:]
    )
    return is_phrase_start


def _names(symbols: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    sizes = np.diff(boundaries, append=len(symbols))
    weights = (
        _mix_bits(np.arange(1, MAX_PHRASE_SYMBOLS + 1, dtype=np.uint64) * _GOLDEN) | 1
    )
    weighted = symbols * weights[np.arange(len(symbols)) - np.repeat(boundaries, sizes)]
    return _mix_bits(
        np.diff(
            np.cumsum(weighted, out=weighted)[boundaries + sizes - 1],
            prepend=np.uint64(0),
        )
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31

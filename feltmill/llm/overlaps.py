"""Compute one tile of the product of a document-by-shingle incidence matrix with its transpose."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from feltmill.llm.arrays import concat_ranges

TILE_LINKS_SCHEMA = "doc_id bigint, root bigint, links bigint"

# Dense multiplication is cheaper for columns that contribute to more than this fraction of a tile's cells.
_DENSE_SHARE = 1 / 256

# Batch sizes: the number of dense columns, and of individual sparse products, held in memory at a time.
_DENSE_COLUMNS = 2048
_SPARSE_PRODUCTS = 1 << 20


def tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link rows by Jaccard similarity across a tile's two blocks, or within the single block of a ``diagonal`` tile.

    Individual pairs are not returned. Each linked row gets ``links``, the total ``copies`` of its neighbours,
    and a ``root`` that identifies its connected component within the tile.
    """
    tile = tile.sort_by("side")
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("doc_id", "size", "copies")
    )
    left = np.flatnonzero(tile["side"].to_numpy() == 0)
    right = (
        np.flatnonzero(tile["side"].to_numpy() == 1)
        if not tile["diagonal"][0].as_py()
        else left
    )

    shingles = tile["shingles"].combine_chunks()
    intersection = overlap_counts(shingles.take(left), shingles.take(right))
    union = sizes[left, None] + sizes[right] - intersection
    first, second = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    first, second = left[first], right[second]
    first, second = first[first < second], second[first < second]

    links = np.bincount(first, copies[second], len(ids)) + np.bincount(
        second, copies[first], len(ids)
    )
    roots = ids[_min_component_labels(first, second, len(ids))]
    return pa.table(
        {"doc_id": ids, "root": roots, "links": links.astype(np.int64)}
    ).filter(links > 0)


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two lists of sets."""
    (left_items, left_rows), (right_items, right_rows) = _sort_by_column(
        left
    ), _sort_by_column(right)
    columns, left_starts, left_counts = np.unique(
        left_items, return_index=True, return_counts=True
    )
    right_starts = np.searchsorted(right_items, columns)
    right_counts = np.searchsorted(right_items, columns, side="right") - right_starts
    pair_counts = left_counts * right_counts
    overlaps = np.zeros((len(left), len(right)), np.int64)

    dense = np.flatnonzero(pair_counts > overlaps.size * _DENSE_SHARE)
    for start in range(0, len(dense), _DENSE_COLUMNS):
        batch = dense[start : start + _DENSE_COLUMNS]
        left_matrix = _incidence_matrix(
            len(left), left_rows, left_starts[batch], left_counts[batch]
        )
        right_matrix = _incidence_matrix(
            len(right), right_rows, right_starts[batch], right_counts[batch]
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)

    pair_counts[dense] = 0
    sparse = np.flatnonzero(pair_counts)
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(pair_counts[sparse]) // _SPARSE_PRODUCTS, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(sparse)]):
        batch = sparse[start:end]
        left_idx = left_rows[concat_ranges(left_starts[batch], left_counts[batch])]
        col_idx = np.repeat(batch, left_counts[batch])
        right_idx = right_rows[
            concat_ranges(right_starts[col_idx], right_counts[col_idx])
        ]
        np.add.at(
            overlaps.ravel(),
            np.repeat(left_idx, right_counts[col_idx]) * len(right) + right_idx,
            1,
        )
    return overlaps


def _sort_by_column(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    items = sets.flatten().to_numpy()
    order = np.argsort(items)
    return items[order], sets.value_parent_indices().to_numpy()[order]


def _incidence_matrix(
    num_rows: int, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((num_rows, len(starts)), np.float32)
    matrix[
        rows[concat_ranges(starts, counts)], np.repeat(np.arange(len(starts)), counts)
    ] = 1
    return matrix


def _min_component_labels(
    first: np.ndarray, second: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node in its connected component, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(first):
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[first] != roots[second]
        first = roots[first[unmerged]]
        second = roots[second[unmerged]]
    return roots

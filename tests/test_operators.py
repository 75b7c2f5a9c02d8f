"""Tests for the generic operators against brute-force references, on skewed input (one key has a third of the rows)."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from feltmill.functions.sql import (
    PRECEDING_ROWS_FRAME,
    PRECEDING_RANGE_FRAME,
    CUMULATIVE_FRAME,
    add_columns,
    over,
)
from feltmill.operators import firsts, joins, running
from feltmill.operators.graphs import connected_components, page_rank
from feltmill.operators.neighbours import find_nearest_neighbours
from feltmill.operators.ratings import fit_bradley_terry
from feltmill.sources.tables import create_small_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_ranking import (
    reference_components,
    reference_page_rank,
    reference_strengths,
)


def table(spark, rows, **columns):
    return create_small_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], columns
    )


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            "hot" if n % 3 == 0 else f"k{rng.randrange(40)}",
            rng.randrange(200),
            rng.choice([None, 1, -4]),
        )
        for n in range(900)
    ]
    return table(
        spark, rows, id="bigint", key="string", moment="bigint", value="bigint"
    )


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MIN_SHARD_ROWS", 25)


def test_selects_and_flags_first_row_per_key(skewed, monkeypatch):
    monkeypatch.setattr(firsts, "HEATS", 4)
    groups = defaultdict(list)
    for row in sorted(collect_rows(skewed), key=lambda row: (row["moment"], row["id"])):
        groups[row["key"]].append(row)
    order = ["moment", "id"]
    assert_same_rows(
        firsts.first_with_copies(skewed, ["key"], order),
        [{**g[0], "copies": len(g)} for g in groups.values()],
    )
    assert_same_rows(
        firsts.flag_first_per_key(skewed, ["key"], order, "leads"),
        [{**row, "leads": row is g[0]} for g in groups.values() for row in g],
    )


def test_salted_lookup_matches_left_join_and_distributes_hot_key(
    spark, skewed, nothing_is_small
):
    lookup_df = table(
        spark, [("hot", 1), ("k3", 2), ("absent", 3)], key="string", extra="int"
    )
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"]),
        skewed.join(lookup_df, "key", "left"),
    )
    shard_counts_df = (
        joins.HotKeys(skewed, ["key"]).salted(skewed).groupBy("key", "_shard").count()
    )
    assert shard_counts_df.agg({"count": "max"}).first()[0] < 50


@pytest.mark.parametrize(
    ("frame", "order"),
    [
        (CUMULATIVE_FRAME, ["moment", "id"]),
        (PRECEDING_ROWS_FRAME, ["moment", "id"]),
        (PRECEDING_RANGE_FRAME, ["moment"]),
    ],
)
def test_running_aggregates_match_window_functions(skewed, monkeypatch, frame, order):
    monkeypatch.setattr(running, "MIN_BLOCK_ROWS", 10)
    window = over(["key"], order, frame)
    assert_same_rows(
        running.with_running_aggregates(
            skewed, ["key"], order, {"total": "value"}, {"latest": "id"}, frame
        ),
        add_columns(skewed, total=f"sum(value) {window}", latest=f"max(id) {window}"),
    )


def test_connected_components_with_chain_star_and_self_loop(spark):
    edges = (
        [(f"c{n}", f"c{n + 1}") for n in range(40)]
        + [("hub", f"s{n}") for n in range(30)]
        + [("é", "é")]
    )
    components_df = connected_components(
        table(spark, edges * 2, source="string", target="string")
    )
    assert {
        row.node: row.component for row in components_df.collect()
    } == reference_components(edges)


def test_page_rank_with_hub_cycle_and_dangling_nodes(spark, nothing_is_small):
    nodes = [f"n{n}" for n in range(40)] + ["x", "y", "alone"]
    edges = [("n0", f"n{n}", float(n)) for n in range(1, 40)] + [
        ("n5", "n0", 1.0),
        ("x", "y", 2.0),
        ("y", "x", 1.0),
    ]
    scores_df = page_rank(
        table(spark, zip(nodes), node="string"),
        table(spark, edges, source="string", target="string", weight="double"),
    )
    assert {row.node: row.score for row in scores_df.collect()} == pytest.approx(
        reference_page_rank(nodes, edges), rel=1e-7
    )


def test_bradley_terry_ratings_with_ties_and_large_field(spark):
    rng = random.Random(4)
    results = [(0, f"p{n}", 1 + n // 2) for n in range(30)] + [
        (1, "tied", 2),
        (1, "also tied", 2),
        (2, "alone", 1),
    ]
    for field in range(3, 23):
        results += [
            (field, f"p{n}", rng.randint(1, 4)) for n in rng.sample(range(40), 3)
        ]
    ratings_df = fit_bradley_terry(
        table(spark, results, field="bigint", node="string", place="bigint"),
        prior_games=5,
    )
    assert_same_rows(
        ratings_df, reference_strengths(results, prior_games=5), tolerance=1e-7
    )


def test_nearest_neighbours_are_exact(spark, monkeypatch):
    monkeypatch.setattr(running, "MIN_BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    distinct_coords = [
        *rng.random((150, 3)),
        *(0.3 + rng.random((150, 3)) / 1000),
        np.zeros(3),
        np.ones(3),
    ]
    points = {
        f"p{n}": tuple(map(float, coords))
        for n, coords in enumerate([*distinct_coords, *[(0.5, 0.25, 0.0)] * 150])
    }
    points_df = table(
        spark,
        [(name, *coords) for name, coords in points.items()],
        name="string",
        x="double",
        y="double",
        w="double",
    )

    expected = []
    for name, coords in points.items():
        nearest = sorted(
            (math.dist(coords, other_coords), other)
            for other, other_coords in points.items()
            if other != name
        )
        for rank, (distance, other) in zip(itertools.count(1), nearest[:5]):
            expected.append(
                {
                    "name": name,
                    "neighbour_rank": rank,
                    "neighbour": other,
                    "distance": distance,
                }
            )
    assert_same_rows(
        find_nearest_neighbours(points_df, "name", ["x", "y", "w"], 5), expected
    )
    assert (
        find_nearest_neighbours(points_df.limit(3), "name", ["x", "y", "w"], 5).count()
        == 6
    )


@pytest.mark.parametrize("limit", [0, 100])
def test_semi_and_anti_join_ids_return_complementary_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    df = spark.range(6)
    ids_df = table(spark, [(1,), (4,), (4,), (9,), (None,)], id="bigint")
    assert sorted(
        row.id for row in joins.semi_join_ids(df, ids_df, "id", 5).collect()
    ) == [1, 4]
    assert sorted(
        row.id for row in joins.anti_join_ids(df, ids_df, "id", 5).collect()
    ) == [0, 2, 3, 5]

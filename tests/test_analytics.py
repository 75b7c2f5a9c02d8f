"""Tests for analytics not expressible in SQL: estimates, graph algorithms, clustering, models and screening."""

import math
import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from feltmill.analytics import predictions, queries
from feltmill.analytics.collusion import screen_pairs
from feltmill.analytics.leaks import owner_leaks
from feltmill.analytics.prizes import prize_equities
from feltmill.functions.cards import DECK
from feltmill.model.rows import usable_rows
from feltmill.sources.tables import player_hands
from tests.support.archive import archive, get_fixture_dir, hand, seat
from tests.support.compare import (
    assert_same_rows,
    collect_concurrently,
    select_columns,
    collect_rows,
)
from tests.support.plain_poker import equity
from tests.support.plain_ranking import (
    reference_components,
    reference_page_rank,
    reference_strengths,
)
from tests.support.plain_sql import (
    run_reference_query,
    run_reference_query_on_rows,
    read_table_rows,
)

MODEL_LABELS = {
    "flop_win_model": "won",
    "fold_to_bet_model": "folded",
    "revealed_strength_model": "improved",
}
NON_MODEL_QUERIES = [
    "chip_flow_rank",
    "player_skill_ratings",
    "player_pool_components",
    "all_in_equity",
    "all_in_luck",
    "similar_players",
    "player_style_clusters",
    "approx_distinct_opponents",
    "approx_bet_size_quantiles",
]
STYLE_FEATURES = ("vpip_rate", "pfr_rate", "aggression")


@pytest.fixture(scope="module")
def styles_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("styles")


@pytest.fixture(scope="module")
def results(spark, data_dir, styles_folder):
    jobs = {
        name: partial(getattr(queries, name), spark, data_dir)
        for name in [*NON_MODEL_QUERIES, *MODEL_LABELS]
    }
    jobs["player_style_clusters"] = partial(
        jobs["player_style_clusters"], str(styles_folder)
    )
    return collect_concurrently(jobs)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Train the models on the largest fixture dataset, which has enough examples to evaluate them."""
    model_dir = tmp_path_factory.mktemp("models")
    jobs = {
        name: partial(
            getattr(queries, name),
            spark,
            get_fixture_dir("sf0.1"),
            str(model_dir / name),
        )
        for name in MODEL_LABELS
    }
    return model_dir, collect_concurrently(jobs)


def test_approx_opponent_counts_are_within_tolerance(results, data_dir):
    opponents = defaultdict(set)
    for row in read_table_rows(data_dir, "player_hands"):
        if row["player"] != row["owner_name"]:
            for month in (f"{row['hand_time_cet']:%Y-%m}", "all"):
                opponents[row["owner_name"], month].add(row["player"])
    actual = {
        (r["owner_name"], r["play_month"]): r["opponents"]
        for r in results["approx_distinct_opponents"].result()
    }
    assert actual == pytest.approx(
        {key: len(players) for key, players in opponents.items()}, rel=0.03
    )


def test_bet_size_quantile_rank_error_is_within_one_percent(results, data_dir):
    sizes_by_group = defaultdict(list)
    for bet in run_reference_query("bet_sizes", data_dir):
        sizes_by_group[bet["table_size"], bet["street"], bet["verb"]].append(
            bet["size"]
        )
    actual = results["approx_bet_size_quantiles"].result()
    assert len(actual) == len(sizes_by_group)
    for row in actual:
        sizes = np.array(sizes_by_group[row["table_size"], row["street"], row["verb"]])
        assert (row["actions"], row["min_size"], row["max_size"]) == (
            len(sizes),
            sizes.min(),
            sizes.max(),
        )
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in sizes
            assert (
                100 * np.mean(sizes < estimate) - 1
                <= percentile
                <= 100 * np.mean(sizes <= estimate) + 1
            )


def test_all_in_equity_matches_reference_evaluator(results, data_dir):
    actual = results["all_in_equity"].result()
    showdowns = run_reference_query("all_in_showdowns", data_dir)
    columns = actual[0].keys() - {"equity"}
    assert_same_rows(
        select_columns(actual, columns), select_columns(showdowns, columns)
    )
    equities = {
        (row["tourn_id"], row["hand_id"], row["player"]): row["equity"]
        for row in actual
    }
    assert sum(equities.values()) == pytest.approx(len(actual) / 2)

    rng = random.Random(6)
    showdowns.sort(key=lambda row: (row["hand_id"], row["tourn_id"], row["player"]))
    for street, sample_size in [("turn", 30), ("flop", 4), ("preflop", 2)]:
        for row in rng.sample(
            [row for row in showdowns if row["street"] == street], sample_size
        ):
            deck = [
                card
                for card in DECK
                if card not in row["own_cards"] + row["other_cards"] + row["board"]
            ]
            if street == "preflop":
                runouts, tolerance = [rng.sample(deck, 5) for _ in range(2500)], 0.035
            else:
                runouts, tolerance = combinations(deck, 5 - len(row["board"])), 1e-9
            expected = equity(
                row["own_cards"],
                row["other_cards"],
                ([*row["board"], *runout] for runout in runouts),
            )
            assert equities[
                row["tourn_id"], row["hand_id"], row["player"]
            ] == pytest.approx(expected, abs=tolerance)


def test_all_in_luck_is_actual_minus_expected_winnings(results, data_dir):
    def get_key(row: dict) -> tuple:
        return row["tourn_id"], row["hand_id"], row["player"]

    pots = {
        get_key(row): row["pot_bb"]
        for row in run_reference_query("all_in_showdowns", data_dir)
    }
    expected = Counter()
    for row in results["all_in_equity"].result():
        expected[row["player"]] += ((row["won_share"] or 0) - row["equity"]) * pots[
            get_key(row)
        ]
    actual = {row["player"]: row["luck_bb"] for row in results["all_in_luck"].result()}
    assert actual == pytest.approx(dict(expected), abs=1e-6)
    assert sum(actual.values()) == pytest.approx(0, abs=1e-6)


def test_player_pools_match_reference_components(results, data_dir):
    players_by_hand = defaultdict(list)
    for row in run_reference_query("dedup_player_hands", data_dir):
        players_by_hand[row["tourn_id"], row["hand_id"]].append(row["player"])
    pools = reference_components(players_by_hand.values())
    sizes = Counter(pools.values())
    hand_counts = Counter(pools[players[0]] for players in players_by_hand.values())
    expected = [
        {
            "player": player,
            "pool": pool,
            "pool_players": sizes[pool],
            "pool_hands": hand_counts[pool],
        }
        for player, pool in pools.items()
    ]
    assert_same_rows(results["player_pool_components"].result(), expected)


def test_chip_flow_rank_matches_reference_page_rank(results, data_dir):
    players = sorted(
        {row["player"] for row in run_reference_query("dedup_player_hands", data_dir)}
    )
    edges = []
    for pair in run_reference_query("head_to_head_records", data_dir):
        edges.append((pair["player_b"], pair["player_a"], pair["a_won_bb"]))
        edges.append((pair["player_a"], pair["player_b"], pair["b_won_bb"]))
    expected = [
        {
            "player": player,
            "won_bb": math.fsum(
                amount for _, target, amount in edges if target == player
            ),
            "lost_bb": math.fsum(
                amount for source, _, amount in edges if source == player
            ),
            "score": float(score),
        }
        for player, score in reference_page_rank(players, edges).items()
    ]
    assert_same_rows(results["chip_flow_rank"].result(), expected)


def test_skill_ratings_match_reference_strengths(results, data_dir):
    ranks = sorted(
        run_reference_query("dim_final_rank", data_dir),
        key=lambda row: row["final_rank"],
    )
    places = {
        (row["tourn_id"], row["player"]): row["final_rank"]
        for row in ranks
        if row["final_rank"] >= 1
    }
    expected = reference_strengths(
        [(*entry, place) for entry, place in places.items()], prior_games=5
    )
    actual = results["player_skill_ratings"].result()
    assert_same_rows(
        actual,
        select_columns([{**row, "player": row["node"]} for row in expected], actual[0]),
        1e-7,
    )


def test_similar_players_are_nearest_neighbours(results, data_dir):
    points = {
        row["player"]: [row[col] for col in STYLE_FEATURES]
        for row in run_reference_query("style_points", data_dir)
    }
    actual = results["similar_players"].result()
    assert (
        len({(row["player"], row["neighbour"]) for row in actual})
        == len(actual)
        == 5 * len(points)
    )
    for row in actual:
        query_point = points[row["player"]]
        distances = sorted(
            math.dist(query_point, point)
            for player, point in points.items()
            if player != row["player"]
        )
        assert row["distance"] == pytest.approx(distances[row["neighbour_rank"] - 1])
        assert row["distance"] == pytest.approx(
            math.dist(query_point, points[row["neighbour"]])
        )


def test_style_clusters_converge(results, data_dir, styles_folder):
    actual = results["player_style_clusters"].result()
    points = run_reference_query("style_points", data_dir)
    assert_same_rows(select_columns(actual, points[0]), points)
    features = np.array([[row[col] for col in STYLE_FEATURES] for row in actual])
    styles = np.array([row["style"] for row in actual])
    centroids = np.array([features[styles == style].mean(axis=0) for style in range(4)])
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (
        np.mean(
            np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
            == styles
        )
        >= 0.95
    )
    assert np.sum((features - centroids[styles]) ** 2) <= 0.6 * np.sum(
        (features - features.mean(axis=0)) ** 2
    )
    profiles = [
        {
            "style": style,
            "players": int(np.sum(styles == style)),
            **dict(zip(STYLE_FEATURES, centroid, strict=True)),
        }
        for style, centroid in enumerate(centroids.tolist())
    ]
    assert_same_rows(
        pq.read_table(styles_folder / "style_profiles").to_pylist(), profiles
    )


@pytest.mark.parametrize(("name", "label"), MODEL_LABELS.items())
def test_models_score_all_held_out_examples_including_edge_cases(
    name, label, results, data_dir
):
    actual = results[name].result()
    held_out = run_reference_query("held_out_examples", data_dir)
    examples = [
        {**row, label: row["label"]} for row in held_out if row["label_name"] == label
    ]
    columns = ["tourn_id", "hand_id", "player", label]
    assert_same_rows(select_columns(actual, columns), select_columns(examples, columns))
    assert all(0 <= list(row.values())[-1] <= 1 for row in actual)


@pytest.mark.parametrize(("name", "label"), MODEL_LABELS.items())
def test_models_beat_baseline_on_held_out_tournaments(name, label, trained):
    model_dir, scored = trained
    squared_errors = [
        (list(row.values())[-1] - row[label]) ** 2 for row in scored[name].result()
    ]
    (metrics,) = pq.read_table(Path(model_dir, name, "errors")).to_pylist()
    assert metrics["test_examples"] == len(squared_errors) >= 1000
    assert metrics["model_error"] == pytest.approx(np.mean(squared_errors))
    assert metrics["model_error"] <= 0.95 * metrics["baseline_error"]


def test_saved_model_reproduces_scores_with_outcomes_masked(spark, trained):
    model_dir, scored = trained
    held_out_df = usable_rows(player_hands(spark, get_fixture_dir("sf0.1"))).filter(
        predictions.IS_HELD_OUT
    )
    mask_exprs = {
        "hand_result": "'folded'",
        "board_turn": "board_flop",
        "board_river": "board_flop",
        "balance": "0D",
    }
    mask_exprs |= {
        f"{street}_actions": "preflop_actions" for street in ("flop", "turn", "river")
    }
    masked_df = held_out_df.selectExpr(
        *(f"{mask_exprs.get(name, name)} AS {name}" for name in held_out_df.columns)
    )
    rescored_df = predictions.score(
        predictions.flop_win_examples(masked_df), str(model_dir / "flop_win_model")
    )
    columns = ["tourn_id", "hand_id", "player", "win_probability"]
    assert_same_rows(
        rescored_df.drop("won").toDF(*columns),
        select_columns(scored["flop_win_model"].result(), columns),
    )


def test_fold_and_strength_features_have_no_target_leakage(spark):
    def make_hand(
        response: str, later_actions: str, cards: list[str], result: str
    ) -> list[dict]:
        outcome = {
            "revealed_cards": cards,
            "card_combination": cards[0],
            "hand_result": result,
            "balance": len(result),
        }
        boards = {
            f"board_{name}": "2c 7d Qs 9h 3s".split()[:n]
            for n, name in enumerate(["flop", "turn", "river"], 3)
        }
        return hand(
            seat(
                "owner",
                1,
                "big blind",
                f"checks / bets 30 {later_actions}",
                posted_blind=20.0,
                start_stack=900.0,
            ),
            seat(
                "rival",
                2,
                "button",
                f"calls 10 / {response}",
                posted_blind=10.0,
                start_stack=700.0,
                **outcome,
            ),
            owner_cards=["Ah", cards[0][0] + "c"],
            **boards,
        )

    def get_first_examples(build_examples, *hands: list[dict]) -> list[dict]:
        examples = (
            collect_rows(
                build_examples(archive(spark, rows)).filter("player = 'rival'")
            )
            for rows in hands
        )
        return [
            min(rows, key=lambda row: row.get("action_order", 0)) for rows in examples
        ]

    strong_hand = make_hand(
        "raises 90 / bets 5",
        ", calls 90 / checks, calls 5",
        ["Qh", "Qd"],
        "won at showdown",
    )
    weak_hand = make_hand(
        "raises 90 / bets 5",
        ", calls 90 / checks, calls 5",
        ["Jh", "4d"],
        "lost at showdown",
    )
    folded_hand = make_hand("folds", "", ["5h", "4d"], "folded")
    for label, (positive, negative) in [
        (
            "folded",
            get_first_examples(
                predictions.fold_to_bet_examples, folded_hand, strong_hand
            ),
        ),
        (
            "improved",
            get_first_examples(
                predictions.revealed_strength_examples, strong_hand, weak_hand
            ),
        ),
    ]:
        assert (positive[label], negative[label]) == (True, False) and positive[
            "features"
        ] == negative["features"]


def make_heads_up_hand(
    hand_id: int,
    winner: str,
    loser: str,
    winner_actions: str,
    loser_actions: str,
    stake: float,
    **overrides,
):
    """Build a settled heads-up hand in which each player contributes ``stake`` and the loser is on the button."""
    return hand(
        seat(loser, 1, "button", loser_actions, posted_blind=10.0, start_stack=1000.0),
        seat(
            winner,
            2,
            "big blind",
            winner_actions,
            posted_blind=20.0,
            start_stack=1000.0,
            balance=2 * stake,
        ),
        hand_id=hand_id,
        total_pot_log=2 * stake,
        **overrides,
    )


def test_owner_leaks_flags_calls_where_winning_players_fold(spark):
    calls = [
        make_heads_up_hand(
            n, "rival", "owner", "checks / bets 100", "calls 10 / calls 100", 120.0
        )
        for n in range(20)
    ]
    folds = [
        make_heads_up_hand(
            n, "rival", "shark", "checks / bets 0", "calls 10 / folds", 20.0
        )
        for n in range(20, 40)
    ]
    wins = [
        make_heads_up_hand(n, "shark", "rival", "calls 80", "raises 80", 100.0)
        for n in range(40, 60)
    ]
    leaks = collect_rows(
        owner_leaks(archive(spark, *calls, *folds, *wins)).filter(
            "owner_name = 'owner'"
        )
    )
    (leak,) = (row for row in leaks if row["street"] == "flop")
    assert (leak["facing"], leak["overplays"], leak["decisions"]) == (
        "bet",
        "passive",
        20,
    )
    assert (leak["mean_bb"], leak["winners_mean_bb"], leak["cost_bb"]) == (-5, 0, 50)


def test_screening_detects_soft_play_ring_and_chip_dumping_without_false_positives(
    spark,
):
    rng, hands = random.Random(9), []
    aggression = {
        f"p{i:02d}": rng.uniform(0.15, 0.5) for i in range(48)
    } | dict.fromkeys("xyz", 0.45)

    def simulate_hand(
        pair: tuple[str, str],
        tourn_id: int,
        soft_play: bool = False,
        dump_rate: float = 0,
    ) -> None:
        winner, loser = rng.sample(pair, 2)
        is_large_pot = rng.random() < 0.02
        if rng.random() < dump_rate:
            (winner, loser), is_large_pot = pair, True
        postflop = {
            name: " / ".join(
                (
                    "bets 0"
                    if not soft_play and rng.random() < aggression[name]
                    else "checks"
                )
                for _ in "ftr"
            )
            for name in pair
        }
        preflop = (
            ("calls 100", "raises 100", 120.0)
            if is_large_pot
            else ("checks", "calls 10", 20.0)
        )
        actions = (
            f"{preflop[0]} / {postflop[winner]}",
            f"{preflop[1]} / {postflop[loser]}",
        )
        hands.append(
            make_heads_up_hand(
                len(hands), winner, loser, *actions, preflop[2], tourn_id=tourn_id
            )
        )

    for pair_index, pair in enumerate(combinations(aggression, 2)):
        for hand_index in range(
            30 if pair in [("x", "y"), ("x", "z"), ("p00", "p01")] else 6
        ):
            simulate_hand(
                pair, 10 + 3 * pair_index + hand_index % 3, soft_play=pair[0] == "x"
            )
    for hand_index in range(50):
        simulate_hand(("p30", "p07"), 1 + hand_index % 2, dump_rate=0.7)

    pairs = collect_rows(screen_pairs(archive(spark, *hands)))
    assert len(pairs) == math.comb(len(aggression), 2) > 1000
    flagged = {
        (row["player_a"], row["player_b"]): row for row in pairs if row["suspicious"]
    }
    assert {
        pair: (row["ring"], row["ring_players"]) for pair, row in flagged.items()
    } == {
        ("p07", "p30"): ("p07", 2),
        ("x", "y"): ("x", 3),
        ("x", "z"): ("x", 3),
    }
    assert flagged["p07", "p30"]["beneficiary"] == "p30" and flagged["p07", "p30"][
        "dump_tourn_id"
    ] in (1, 2)
    assert np.mean([row["p_value"] <= 0.05 for row in pairs]) <= 0.05


def test_prize_equity_is_expected_prize_over_all_finishing_orders(spark):
    stacks = {"a": 500.0, "b": 3000.0, "c": 500.0, "d": 1000.0}
    prizes = {"a": 50.0, "b": 30.0, "c": 20.0, "d": None}

    def make_hand(
        hand_id: int, players: str, seats: str = "1234", **overrides
    ) -> list[dict]:
        rows = (
            seat(name, int(n), **{"start_stack": stacks[name], **overrides})
            for name, n in zip(players, seats)
        )
        return hand(*rows, hand_id=hand_id)

    finishes = [
        make_hand(10 + n, name, final_rank=n, prize=prizes[name])
        for n, name in enumerate(stacks, 1)
    ]
    ineligible_hands = [make_hand(2, "abd"), make_hand(3, "abc", seats="112")]
    ineligible_hands += [
        make_hand(4, "ab", start_stack=0.0),
        make_hand(5, "ab", start_stack=None),
    ]
    expected = Counter()
    for order in permutations(stacks):
        prob = math.prod(
            stacks[name] / sum(stacks[other] for other in order[n:])
            for n, name in enumerate(order)
        )
        expected.update(
            {
                name: prob * (prize or 0)
                for name, prize in zip(order, prizes.values(), strict=True)
            }
        )
    assert_same_rows(
        prize_equities(
            archive(
                spark,
                make_hand(1, "dcba"),
                make_hand(1, "dcba"),
                *finishes,
                *ineligible_hands,
            )
        ),
        [
            {
                "tourn_id": 7,
                "hand_id": 1,
                "player": name,
                "players_left": 4,
                "chip_share": stack / 5000,
            }
            | {
                "prize_equity": expected[name],
                "place": place,
                "prize": prizes[name] or 0.0,
            }
            for place, (name, stack) in enumerate(stacks.items(), 1)
        ],
    )


def test_league_screening_covers_all_opponent_pairs_and_flags_few(spark):
    players_by_hand = defaultdict(set)
    for row in run_reference_query_on_rows(
        "kept_rows", read_table_rows(get_fixture_dir("sf0.01"), "league_hands")
    ):
        players_by_hand[row["tourn_id"], row["hand_id"]].add(row["player"])
    expected_pairs = {
        pair
        for players in players_by_hand.values()
        for pair in combinations(sorted(players), 2)
    }
    pairs = collect_rows(
        queries.league_collusion_screening(spark, get_fixture_dir("sf0.01"))
    )
    assert sorted((pair["player_a"], pair["player_b"]) for pair in pairs) == sorted(
        expected_pairs
    )
    assert all(0 <= pair["p_value"] <= pair["adjusted_p"] <= 1 for pair in pairs)
    assert all(pair["suspicious"] == (pair["ring"] is not None) for pair in pairs)
    assert sum(pair["suspicious"] for pair in pairs) <= 4

"""Test the statistics and audit queries on six hands against manually calculated results."""

from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from feltmill.catalogue import all_queries
from tests.support.archive import NOON, hand, seat, write_rows
from tests.support.compare import assert_same_rows, collect_concurrently

# Hand timestamps. The gaps before T2 and T5 are exactly 30 minutes; the gap before T4 is one second longer.
T1, T2, T3, T4, T5 = (
    NOON + timedelta(seconds=offset) for offset in (0, 1800, 2700, 4501, 6301)
)
T6 = datetime(2024, 6, 1)
HOUR = timedelta(hours=1)

BUTTON = "button"
SMALL = "small blind"
BIG = "big blind"
UNCONTESTED = "won without showdown"
SHOWN = "won at showdown"
FOLDED = "folded"
PRICE = "$1.10+$0.10"
HALF_CENT_PRICE = "$1+$0.005"


def player(name: str, position: str, stack: float, play: str = "", **overrides) -> dict:
    blind = {SMALL: 10.0, BIG: 20.0}.get(position)
    overrides = {"start_stack": stack, "posted_blind": blind} | overrides
    return seat(name, {"o": 1, "b": 3}.get(name, 2), position, play, **overrides)


def wins(
    chips: float, uncalled_returned: float | None, result: str = UNCONTESTED
) -> dict:
    return {
        "balance": chips,
        "uncalled_returned": uncalled_returned,
        "hand_result": result,
    }


def at(hand_id: int, time: datetime, offset: int | None, *pots: float) -> dict:
    local_time = (
        {
            "hand_time_local": time + offset * HOUR,
            "hand_timezone": ["EET", "EEST"][offset - 1],
        }
        if offset
        else {}
    )
    summary = {"total_pot_log": sum(pots) or None, "pot_breakdown": pots}
    return {"hand_id": hand_id, "hand_time_cet": time, **local_time, **summary}


ARCHIVE = [
    # A continuation-bet bluff of exactly half the pot. It is raised before b acts.
    *hand(
        player("o", BUTTON, 1000, "raises 40 / bets 90, folds"),
        player("a", SMALL, 1000, "calls 50 / checks, raises 110", **wins(360, 110)),
        player("b", BIG, 1000, "calls 40 / checks, folds"),
        board_flop=["2c", "7d", "Qs"],
        **at(1, T1, 1, 360),
    ),
    # A three-bet, and a later duplicate that omits b and has conflicting values for the other players.
    *hand(
        player("o", BIG, 850, "raises 140", **wins(130, 140)),
        player("a", BUTTON, 1210, "raises 40, folds"),
        player("b", SMALL, 940, "folds"),
        **at(2, T2, 1, 130),
    ),
    *hand(
        player("o", BIG, 850, "raises 141", **wins(130, 140)),
        player("a", BUTTON, 1210, "raises 40, folds", balance=0.0),
        source_file="z/copy.parquet",
        **at(2, T2, 1, 130),
    ),
    # A second tournament that overlaps the first.
    *hand(
        player("o", BUTTON, 500, "folds", posted_blind=10.0),
        player("c", BIG, 500, **wins(20, 10)),
        **{"tourn_id": 8, "buy_in": HALF_CENT_PRICE, "table_size": 2},
        **at(3, T3, None, 20),
    ),
    # An all-in that eliminates b, whose card combination is mislabeled.
    *hand(
        player(
            "o",
            SMALL,
            920,
            "calls 910",
            revealed_cards=["Ah", "Ad"],
            card_combination="two pair, Aces and Kings",
        )
        | wins(1860, None, SHOWN),
        player("a", BIG, 1150, "folds"),
        player(
            "b",
            BUTTON,
            930,
            "raises 910",
            revealed_cards=["Qc", "Jc"],
            card_combination="a straight, Nine to King",
        )
        | {"hand_result": "lost at showdown", "uncalled_returned": 10, "final_rank": 3},
        owner_cards=["Ad", "Ah"],
        **{
            name: "Kh Kd 4h 9c 2s".split()[:n]
            for n, name in enumerate(["board_flop", "board_turn", "board_river"], 3)
        },
        **at(4, T4, 2, 1800, 60),
    ),
    # b has re-entered, a's stack has an unexplained 30-chip shortfall, and the reported pot is wrong.
    *hand(
        player("o", BUTTON, 1860, "folds", final_rank=1, prize=3.0, bounty_won=0.25),
        player("a", SMALL, 1100, "folds"),
        player("b", BIG, 1000, **wins(20, 10)),
        **at(5, T5, 1, 20) | {"total_pot_log": 25},
    ),
    # A truncated hand.
    *hand(
        player("o", BUTTON, 500, "calls", posted_blind=10.0),
        player("c", BIG, 500),
        **{"tourn_id": 9, "buy_in": "Freeroll", "level_label": "?"},
        **at(6, T6, None),
    ),
]

# Ten hands in which x raises three times and folds otherwise.
HEADS_UP_ROWS = [
    row
    for hand_id in range(10)
    for row in hand(
        (
            player(
                "x", BUTTON, 500, "raises 20", posted_blind=10.0, seat=1, **wins(40, 20)
            )
            if hand_id < 3
            else player("x", BUTTON, 500, "folds", posted_blind=10.0, seat=1)
        ),
        (
            player("y", BIG, 500, "folds")
            if hand_id < 3
            else player("y", BIG, 500, **wins(20, 10))
        ),
        **at(hand_id, T1, None, 40 if hand_id < 3 else 20),
    )
]

EXPECTED_HEADS_UP = {
    "six_max_style_winrates": [
        (metric, *bucket)
        for metric in ("vpip", "pfr")
        for bucket in [(3, 1, 10, -5.0), (0, 1, 10, 5.0)]
    ],
    "hand_fingerprint_risk": [("preflop", 10, 2, 0, 3, 7, 0.0)],
}

EXPECTED_ARCHIVE = {
    "player_preflop_stats": [
        ("o", 6, 4, 2, 2, 1, 4 / 6, 2 / 6, 0.5),
        ("a", 4, 2, 1, 2, 0, 0.5, 0.25, 0.0),
        ("b", 4, 2, 1, 2, 0, 0.5, 0.25, 0.0),
        ("c", 2, 0, 0, 0, 0, 0.0, 0.0, None),
    ],
    "continuation_bet_stats": [
        ("o", 1, 1, 0, 0, 1.0, None),
        ("a", 0, 0, 1, 0, None, 0.0),
    ],
    "showdown_aggression_stats": [
        ("o", 2, 1, 1, 1, 1, 0, 0.5, 1.0, None),
        ("a", 1, 1, 0, 0, 1, 0, 0.0, None, None),
        ("b", 2, 0, 1, 0, 0, 0, 0.5, 0.0, None),
    ],
    "position_results": [
        ("o", BUTTON, 2, 0.5, 0.5, -400.0),
        ("o", SMALL, 1, 1.0, 0.0, 4700.0),
        ("o", BIG, 1, 1.0, 1.0, 350.0),
    ],
    "three_bet_profit": [(BIG, BUTTON, "deep", 1, 1, 0, 3.5)],
    "blind_steal_stats": [(1, False, 3, 3, 0, (-7.5 - 3 - 46) / 3)],
    "flop_texture_stats": [("Q", 3, False, 1, 1, 1, 0), ("K", 2, True, 1, 0, 0, 0)],
    "bluff_outcomes": [("flop", "medium", True, 1, 0, -7.5)],
    "frequent_betting_lines": [
        ("preflop", 1, "calls", 1, 1 / 6, 0),
        ("preflop", 2, "folds", 1, 1 / 6, 0),
        ("preflop", 3, "folds folds", 1, 1 / 6, 0),
        ("preflop", 4, "raises calls calls", 1, 1 / 6, 0),
        ("preflop", 5, "raises calls folds", 1, 1 / 6, 1),
        ("preflop", 6, "raises folds raises folds", 1, 1 / 6, 0),
        ("flop", 1, "checks checks bets raises folds folds", 1, 1.0, 0),
    ],
    "action_mix_by_stakes": [
        (PRICE, 6, "winner", "preflop", "raises", 2, 0.5, 6.0),
        (PRICE, 6, "winner", "preflop", "calls", 1, 0.25, 45.5),
        (PRICE, 6, "winner", "preflop", "folds", 1, 0.25, 0.0),
        (PRICE, 6, "winner", "flop", "bets", 1, 0.5, 4.5),
        (PRICE, 6, "winner", "flop", "folds", 1, 0.5, 0.0),
        (PRICE, 6, "unknown", "preflop", "calls", 1, 0.2, 2.5),
        (PRICE, 6, "unknown", "preflop", "raises", 1, 0.2, 3.0),
        (PRICE, 6, "unknown", "preflop", "folds", 3, 0.6, 0.0),
        (PRICE, 6, "unknown", "flop", "checks", 1, 0.5, 0.0),
        (PRICE, 6, "unknown", "flop", "raises", 1, 0.5, 10.0),
        (PRICE, 6, "out", "preflop", "calls", 1, 1 / 3, 2.0),
        (PRICE, 6, "out", "preflop", "folds", 1, 1 / 3, 0.0),
        (PRICE, 6, "out", "preflop", "raises", 1, 1 / 3, 46.5),
        (PRICE, 6, "out", "flop", "checks", 1, 0.5, 0.0),
        (PRICE, 6, "out", "flop", "folds", 1, 0.5, 0.0),
        (HALF_CENT_PRICE, 2, "unknown", "preflop", "folds", 1, 1.0, 0.0),
        ("Freeroll", 6, "unknown", "preflop", "calls", 1, 1.0, None),
    ],
    "starting_hand_results": [
        ("o", "AKo", 3, 2, 1, -150.0),
        ("o", "AA", 1, 1, 1, 4700.0),
    ],
    "result_strength_position_cube": [
        *(
            (result, holding, position, *totals)
            for (*dimensions, totals) in [
                (FOLDED, "High Card", BUTTON, (4, 0, 0.0, 0.0)),
                (UNCONTESTED, "High Card", BIG, (1, 1, 1.0, 130.0)),
                (SHOWN, "One Pair", SMALL, (1, 1, 1.0, 1860.0)),
            ]
            for result, position in [
                (dimensions[0], dimensions[2]),
                (dimensions[0], "all"),
                ("all", dimensions[2]),
            ]
            for holding in (dimensions[1], "all")
        ),
        ("all", "High Card", "all", 5, 1, 0.2, 130.0),
        ("all", "One Pair", "all", 1, 1, 1.0, 1860.0),
        ("all", "all", "all", 6, 2, 1 / 3, 1990.0),
    ],
    "tournament_profit": [
        ("o", 7, "$", 1.2, 1, 3.0, 0.25, 2.05),
        ("o", 8, "$", 1.01, -1, 0.0, 0.0, -1.01),
        ("o", 9, "$", 0.0, -1, 0.0, 0.0, 0.0),
    ],
    "owner_roi_by_month": [
        ("o", "$", "2024-05", 2, 1, 1, 1, 2.21, 1.04, 1.04 / 2.21),
        ("o", "$", "2024-06", 1, 1, 0, 0, 0.0, 0.0, None),
        ("o", "$", "all", 3, 2, 1, 1, 2.21, 1.04, 1.04 / 2.21),
    ],
    "bankroll_curve": [
        ("o", "$", 7, 1, 2.05, 2.05, 2.05, 0.0, 0),
        ("o", "$", 8, 2, -1.01, 1.04, 2.05, 1.01, 1),
        ("o", "$", 9, 3, 0.0, 1.04, 2.05, 1.01, 2),
    ],
    "biggest_swings_per_owner": [
        ("o", "win", 1, 7, 4, T4, 20.0, 940.0, 47.0),
        ("o", "win", 2, 7, 2, T2, 20.0, 70.0, 3.5),
        ("o", "loss", 1, 7, 1, T1, 20.0, -150.0, -7.5),
        ("o", "loss", 2, 8, 3, T3, 20.0, -10.0, -0.5),
    ],
    "play_sessions": [
        ("o", T1, T3, 3, 2, 2700),
        ("o", T4, T5, 2, 1, 1800),
        ("o", T6, T6, 1, 1, 0),
    ],
    "fatigue_by_local_hour": [
        (13, 0, 1, 1, 1.0, -750.0),
        (13, 1, 1, 1, 1.0, 350.0),
        (-1, 1, 1, 1, 0.0, -50.0),
        (15, 0, 1, 1, 1.0, 4700.0),
    ],
    "multi_tabling_results": [("o", 1, 5, 3, 4300 / 3), ("o", 2, 1, 1, -50.0)],
    "owner_clock_history": [
        ("o", 1, 60, "EET", T1, T4, 2),
        ("o", 2, 120, "EEST", T4, T5, 1),
        ("o", 3, 60, "EET", T5, None, 1),
    ],
    "head_to_head_records": [
        ("a", "b", 4, 1, 0, 3.0, 0.0),
        ("a", "o", 4, 1, 0, 7.5, 4.0),
        ("b", "o", 4, 1, 1, 0.0, 46.5),
        ("c", "o", 2, 2, 0, 0.5, 0.0),
    ],
    "opponent_stats_before_hand": [
        ("o", 7, 1, "a", 0, None, None, None),
        ("o", 7, 2, "a", 1, 1.0, 0.0, T1),
        ("o", 7, 4, "a", 2, 1.0, 0.5, T2),
        ("o", 7, 5, "a", 3, 2 / 3, 1 / 3, T4),
        ("o", 7, 1, "b", 0, None, None, None),
        ("o", 7, 2, "b", 1, 1.0, 0.0, T1),
        ("o", 7, 4, "b", 2, 0.5, 0.0, T2),
        ("o", 7, 5, "b", 3, 2 / 3, 1 / 3, T4),
        ("o", 8, 3, "c", 0, None, None, None),
        ("o", 9, 6, "c", 1, 0.0, 0.0, T3),
    ],
    "survival_by_level": [(6, 1, 3, 1, 2, 2 / 3), (2, 1, 2, 0, 2, 1.0)],
    "pot_reconciliation": [
        (7, 1, 470.0, 110.0, 360.0, 0.0, "ok"),
        (7, 2, 270.0, 140.0, 130.0, 0.0, "ok"),
        (8, 3, 30.0, 10.0, 20.0, 0.0, "ok"),
        (7, 4, 1870.0, 10.0, 1860.0, 0.0, "ok"),
        (7, 5, 30.0, 10.0, 25.0, -5.0, "mismatch"),
        (9, 6, 30.0, 0.0, None, None, "unknown"),
    ],
    "payout_reconciliation": [
        (7, 1, 360.0, 1, 360.0, 1, 360.0, True, True),
        (7, 2, 130.0, 1, 130.0, 1, 130.0, True, True),
        (8, 3, 20.0, 1, 20.0, 1, 20.0, True, True),
        (7, 4, 1860.0, 2, 1860.0, 1, 1860.0, True, True),
        (7, 5, 25.0, 1, 20.0, 1, 20.0, False, False),
        (9, 6, None, 0, 0.0, 0, 0.0, None, None),
    ],
    "stack_continuity": [
        (7, 5, "b", 4, 10.0, 1000.0, "re_entry"),
        (7, 5, "a", 4, 1130.0, 1100.0, "unexplained"),
    ],
    "converted_row_defects": [
        ("o-6/20240501-T9.parquet", 0, "missing_amount"),
        *(
            ("o-6/20240501-T9.parquet", row, defect)
            for row in (0, 1)
            for defect in ("bad_level", "no_summary")
        ),
    ],
    "archive_copy_conflicts": [(7, 2, 2, 1, "o-2/20240501-T7.parquet", 3, 1, 1, 1)],
    "showdown_label_agreement": [(3, 3, 1, True), (5, 2, 1, False)],
    "gdpr_export_random_salt": [
        (True, 3, 6, 1, 12),
        (False, 1, 4, 2, 18),
        (False, 2, 2, 1, 2),
    ],
}
EXPECTED = EXPECTED_ARCHIVE | EXPECTED_HEADS_UP


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in [("archive", ARCHIVE), ("duels", HEADS_UP_ROWS)]:
        write_rows(rows, "player_hands", data_dir / name / "player_hands.parquet")
    return data_dir


@pytest.fixture(scope="module")
def results(spark, folder):
    jobs = {
        name: partial(
            all_queries()[name],
            spark,
            str(folder / ("duels" if name in EXPECTED_HEADS_UP else "archive")),
        )
        for name in EXPECTED
    }
    for name in ("pot_reconciliation", "converted_row_defects"):
        jobs[name] = partial(jobs[name], str(folder))
    return collect_concurrently(jobs)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(name, results):
    actual = results[name].result()
    assert_same_rows(
        actual, [dict(zip(actual[0], row, strict=True)) for row in EXPECTED[name]]
    )


def test_writes_pot_mismatches_and_defective_rows(results, folder):
    assert pq.read_table(
        folder / "pot_mismatches", columns=["hand_id", "difference"]
    ).to_pylist() == [{"hand_id": 5, "difference": -5.0}]
    assert {
        row["player"]: sorted(row["defects"])
        for row in pq.read_table(folder / "defective_rows").to_pylist()
    } == {
        "o": ["bad_level", "missing_amount", "no_summary"],
        "c": ["bad_level", "no_summary"],
    }

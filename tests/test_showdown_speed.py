"""Equity performance tests. Board enumeration and ranking is the hot path, so it must be JIT-compiled."""

import math
import re

import pytest

from feltmill.analytics import equity
from feltmill.functions.showdown import (
    MATCHUP_KEY,
    generate_full_boards,
    compute_equities,
)
from feltmill.model import replay
from feltmill.sources.tables import with_settings
from tests.support.archive import archive, hand, seat
from tests.support.work import plan_text


def test_codegen_methods_stay_under_jit_size_limit(spark):
    session = with_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    matchups_df = session.createDataFrame([(6, 24, 0)], MATCHUP_KEY).repartition(
        2, *MATCHUP_KEY
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_text(compute_equities(matchups_df), "codegen")
    )
    assert method_sizes and max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("shown", [3, 4, 5])
def test_each_postflop_runout_is_generated_exactly_once(spark, shown):
    matchups_df = spark.createDataFrame([(6, 24, (2**shown - 1) << 5)], MATCHUP_KEY)
    boards = [row["board"] for row in generate_full_boards(matchups_df).collect()]
    assert len(boards) == len(set(boards)) == math.comb(48 - shown, 5 - shown)


def test_only_two_player_all_in_showdowns_are_replayed(spark, monkeypatch):
    replayed = set()
    explode_events = replay.explode_events

    def spy_explode_events(df):
        replayed.update(map(tuple, df.select("hand_id", "player").collect()))
        return explode_events(df)

    def make_hand(hand_id, showdown_players, all_in_players):
        results = dict.fromkeys("abc", "folded") | dict.fromkeys(
            showdown_players, "lost at showdown"
        )
        seats = (
            seat(
                player,
                n,
                hand_result=results[player],
                flop_all_in=player in all_in_players,
            )
            for n, player in enumerate("abc", 1)
        )
        return hand(*seats, hand_id=hand_id, board_river=["2c", "7d", "9h", "Js", "Kc"])

    monkeypatch.setattr(replay, "explode_events", spy_explode_events)
    hands = (
        make_hand(1, "ab", "a"),
        make_hand(2, "ab", ""),
        make_hand(3, "abc", "a"),
        make_hand(4, "ab", "c"),
    )
    equity._all_in_showdowns(archive(spark, *hands))
    assert replayed == {(1, "a"), (1, "b"), (1, "c")}

"""Tests for event ordering and replay against manually computed results, and for the two main query plans."""

import re

import pytest

from feltmill.audits.star import integrity_violations
from feltmill.model import hands, queries
from feltmill.model.fact import fact_player_action
from feltmill.model.star import register_views, build_star_schema
from feltmill.parsing.convert import convert_logs
from feltmill.parsing.status import IS_FAULTY, inspect_files
from feltmill.schema import DIM_HAND, DIM_TOURNAMENT, FACT, HAND_LOGS_SCHEMA
from feltmill.sources.scratch import materialize
from feltmill.sources.tables import read_table, table_path
from tests.support.archive import archive, hand, seat
from tests.support.compare import assert_same_rows, collect_rows

FLOP = ["As", "7d", "2c"]

RERAISED = hand(
    seat(
        "a",
        8,
        "button",
        "raises 40, calls 100 / folds",
        start_stack=500.0,
        posted_ante=2.0,
    ),
    seat(
        "b",
        9,
        "small blind",
        "raises 100 / bets 50",
        start_stack=300.0,
        posted_ante=2.0,
        posted_blind=10.0,
    ),
    seat(
        "c",
        1,
        "big blind",
        "folds",
        start_stack=100.0,
        posted_ante=2.0,
        posted_blind=20.0,
    ),
    hand_id=1,
    board_flop=FLOP,
)
HEADS_UP = hand(
    seat(
        "a",
        1,
        "button",
        "calls 10 / checks",
        posted_blind=10.0,
        revealed_cards=["7h", "7c"],
    ),
    seat(
        "b",
        2,
        "big blind",
        "checks / checks",
        posted_blind=20.0,
        revealed_cards=["Qs", None],
    ),
    hand_id=2,
    board_flop=FLOP,
)
SHORT_BLIND = hand(
    seat("a", 1, "button", "raises 60"),
    seat("b", 2, "small blind", "calls 70", posted_blind=10.0),
    seat("c", 3, "big blind", posted_blind=4.0),
    seat("d", 4, None, "calls 20, folds"),
    hand_id=3,
)
LOST_AMOUNT = hand(
    seat("a", 1, None, "raises, calls 30", posted_blind=10.0),
    seat("b", 2, None, "raises 20", posted_blind=20.0),
    hand_id=4,
)
DUPLICATE_HAND = hand(
    seat("z", 1, None, "bets 5"), seat("a", 2, None, "bets 999"), hand_id="02"
)
WITHOUT_ID = hand(seat("a", 1, None, "bets 5"), hand_id="Unknown")
ALL_HANDS = (RERAISED, HEADS_UP, SHORT_BLIND, LOST_AMOUNT, WITHOUT_ID)


@pytest.fixture(scope="module")
def star(spark):
    return {
        name: materialize(df)
        for name, df in build_star_schema(archive(spark, *ALL_HANDS)).items()
    }


def collect_hand_events(fact_df, hand_id: int, *columns: str) -> list[tuple]:
    events_df = fact_df.filter(f"hand_id = {hand_id}").orderBy("action_order")
    return [tuple(event.values()) for event in collect_rows(events_df.select(*columns))]


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_raise_amount_is_added_to_current_bet(star):
    amount_columns = ("added_value", "total_value", "total_pot", "stack_after")
    assert collect_hand_events(star[FACT], 1, "player", "verb", *amount_columns) == [
        ("c", "posts ante", 2, 2, 2, 98),
        ("a", "posts ante", 2, 2, 4, 498),
        ("b", "posts ante", 2, 2, 6, 298),
        ("b", "posts small blind", 10, 12, 16, 288),
        ("c", "posts big blind", 20, 22, 36, 78),
        ("a", "raises", 60, 62, 96, 438),
        ("b", "raises", 150, 162, 246, 138),
        ("c", "folds", 0, 22, 246, 78),
        ("a", "calls", 100, 162, 346, 338),
        ("b", "bets", 50, 50, 396, 88),
        ("a", "folds", 0, 0, 396, 338),
    ]


def test_heads_up_button_acts_first_preflop_then_last_and_cards_match_street(star):
    assert collect_hand_events(
        star[FACT], 2, "player", "verb", "board_c1", "owner_score", "revealed_score"
    ) == [
        ("a", "posts small blind", None, 1, 2),
        ("b", "posts big blind", None, 1, None),
        ("a", "calls", None, 1, 2),
        ("b", "checks", None, 1, None),
        ("b", "checks", "As", 2, None),
        ("a", "checks", "As", 2, 4),
    ]


def test_short_blind_sets_action_order_and_full_call_sets_current_bet(star):
    assert collect_hand_events(star[FACT], 3, "player", "added_value") == [
        ("b", 10),
        ("c", 4),
        ("d", 20),
        ("a", 80),
        ("b", 70),
        ("d", 0),
    ]


def test_missing_amount_does_not_affect_later_events_and_blinds_are_inferred_from_size(
    star,
):
    assert collect_hand_events(star[FACT], 4, "verb", "added_value", "total_pot") == [
        ("posts small blind", 10, 10),
        ("posts big blind", 20, 30),
        ("raises", None, None),
        ("raises", 20, 50),
        ("calls", 30, 80),
    ]


def test_deduplication_gives_same_result_before_or_after_shuffle(spark):
    archive_df = archive(spark, HEADS_UP * 30, DUPLICATE_HAND)
    events = collect_rows(fact_player_action(archive_df))
    assert sorted(event["added_value"] for event in events) == [0, 0, 0, 10, 10, 20, 25]
    assert_same_rows(
        hands.partition_by_hand(archive_df, few_copies=True),
        hands.partition_by_hand(archive_df),
    )


def test_views_join_by_their_keys(spark, star):
    register_views(star)
    joined_df = spark.sql("""SELECT * FROM fact_player_action
        JOIN dim_hand USING (owner_name, tourn_id, hand_id)
        JOIN dim_tournament USING (owner_name, tourn_id)
        JOIN dim_final_rank USING (owner_name, tourn_id, player)""")
    assert joined_df.count() == star[FACT].count() == 28


def test_integrity_checks_detect_violations(star):
    corrupted_star = {
        **star,
        FACT: star[FACT].filter("hand_id <> 3 AND (hand_id, action_order) <> (1L, 2)"),
        DIM_HAND: star[DIM_HAND].filter("hand_id <> 2"),
        DIM_TOURNAMENT: star[DIM_TOURNAMENT].union(star[DIM_TOURNAMENT]),
    }
    violations = {
        row.rule_name: row.violations
        for row in integrity_violations(corrupted_star).collect()
        if row.violations
    }
    assert violations == {
        "missing_amount": 1,
        "order_gap": 1,
        "hand_without_events": 1,
        "no_dim_hand": 6,
        "no_dim_tournament": 21,
    }


def test_fact_plan_is_lazy_deduplicates_map_side_and_does_not_shuffle_events(
    spark, data_dir, capsys
):
    spark.sparkContext.setJobGroup("planning", "")
    fact_df = queries.fact_player_action(spark, data_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")

    plan = capture_plan(fact_df, capsys)
    assert (plan.count("Exchange"), plan.count("FileScan"), plan.count("Python")) == (
        2,
        1,
        0,
    )
    assert (
        plan.index("Generate")
        < plan.index("Exchange")
        < plan.rindex("Exchange")
        < plan.index("Partial")
    )
    assert len(re.findall(r"\bSort \[", plan[: plan.index("Exchange")])) == 3


def test_event_ordering_prunes_owner_cards_column(spark, data_dir, capsys):
    assert "owner_cards" not in capture_plan(
        queries.order_hand_events(spark, data_dir), capsys
    )


def test_conversion_decodes_once_without_shuffles_or_python_udfs(
    spark, data_dir, capsys
):
    logs_df = read_table(spark, table_path(data_dir, "hand_logs"), HAND_LOGS_SCHEMA)
    for df in (
        convert_logs(logs_df).filter("seat = 1"),
        inspect_files(logs_df).filter(IS_FAULTY),
    ):
        plan = capture_plan(df, capsys)
        assert (
            plan.count("makeValid"),
            plan.count("Exchange"),
            plan.count("Python"),
        ) == (1, 0, 0)

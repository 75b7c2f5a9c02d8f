"""Log parsing tests: exact values for known hands, and all logs against a line-by-line reference parser."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from functools import partial

import pytest

from feltmill.audits.queries import rebuilt_order_versus_log, trimmed_log_actions
from feltmill.parsing import queries
from feltmill.parsing.convert import convert_logs
from feltmill.parsing.hands import parse_hands
from feltmill.parsing.journal import get_latest_file_status, get_resume_decisions
from feltmill.parsing.knockouts import LEDGER_SOURCE_FIELDS, knockout_ledger
from feltmill.parsing.players import PLAYER_SOURCE_FIELDS, parse_players
from feltmill.schema import CONVERTED_SCHEMA, JOURNAL_SCHEMA
from feltmill.sources.tables import create_small_df
from tests.support.compare import (
    assert_same_rows,
    collect_concurrently,
    select_columns,
    collect_rows,
)
from tests.support.logs import KNOCKOUT_LOG, SATELLITE_LOG, create_logs_df, delivery
from tests.support.plain_reader import validate_files, read_hands
from tests.support.plain_sql import run_reference_query_on_rows, read_table_rows

PER_HAND_QUERIES = ["parse_hand_headers", "parse_hand_times", "parse_boards_and_pots"]
PER_PLAYER_QUERIES = [
    "parse_seats_and_posts",
    "parse_player_actions",
    "parse_hand_outcomes",
    "parse_finishes_and_awards",
]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    names = [
        "split_log_hands",
        "knockout_ledger",
        *PER_HAND_QUERIES,
        *PER_PLAYER_QUERIES,
    ]
    functions = [
        rebuilt_order_versus_log,
        trimmed_log_actions,
        *(getattr(queries, name) for name in names),
    ]
    return collect_concurrently(
        {query.__name__: partial(query, spark, data_dir) for query in functions}
    )


@pytest.fixture(scope="module")
def hands(data_dir):
    return [
        hand
        for file in read_table_rows(data_dir, "hand_logs")
        for hand in read_hands(file)
    ]


@pytest.fixture(scope="module")
def done_files(data_dir):
    files = validate_files(read_table_rows(data_dir, "hand_logs"))
    return sorted(
        (file for file in files if file["status"] == "done"),
        key=lambda file: file["file_id"],
    )


@pytest.fixture(scope="module")
def players(spark):
    converted_df = convert_logs(
        create_logs_df(spark, delivery(1, KNOCKOUT_LOG), delivery(2, SATELLITE_LOG))
    )
    assert converted_df.select(*CONVERTED_SCHEMA).dtypes == list(
        CONVERTED_SCHEMA.items()
    )
    return {row["player"]: row for row in collect_rows(converted_df)}


def assert_row_contains(row: dict, **expected) -> None:
    assert {name: row[name] for name in expected} == expected


def test_parses_hand_level_fields(players):
    assert_row_contains(
        players["Ann"],
        modality="USD Hold'em No Limit",
        buy_in="$0.74+$0.36+$0.10",
        tourn_id="77",
        table_id="3",
        hand_id="501",
        table_size=6,
        playing=4,
        level_label="IV",
        blinds=[30, 60],
        ante=5,
        hand_time_cet=datetime(2024, 7, 9, 20, 37, 40),
        hand_time_local=datetime(2024, 7, 9, 21, 37, 40),
        hand_timezone="CEST",
        owner_name="folded [x] won",
        owner_cards=["Qc", "Jc"],
        board_turn=["2s", "7d", "Kh", "9c"],
        total_pot_log=1120,
        pot_breakdown=[920, 200],
        rake=0,
    )
    assert_row_contains(
        players["Зоя"],
        modality="Hold'em No Limit",
        buy_in="Freeroll",
        hand_time_cet=datetime(2024, 1, 5, 13, 5, 9),
        hand_time_local=None,
        hand_timezone=None,
        ante=None,
        board_flop=[],
        pot_breakdown=[40],
    )


def test_similar_nicknames_and_chat_do_not_affect_player_fields(players):
    assert_row_contains(
        players["Ann"],
        seat_position="button",
        posted_blind=None,
        preflop_actions=[["raises", "90"], ["calls", "150"]],
        preflop_all_in=False,
        hand_result="won at showdown",
        card_combination="three of a kind, Kings",
        balance=1120,
        bounty_won=0.36,
        final_rank=-1,
    )
    assert_row_contains(
        players["Ann (2)"],
        start_stack=305,
        bounty=0.72,
        preflop_all_in=True,
        final_rank=4,
        prize=1,
    )
    assert_row_contains(
        players["ann"],
        preflop_actions=[["folds", ""]],
        flop_actions=[["", ""]],
        balance=None,
    )
    assert_row_contains(
        players["folded [x] won"],
        hand_result="mucked at showdown",
        revealed_cards=["Qc", "Jc"],
        start_stack=None,
        bounty=None,
    )


def test_parses_final_hand_of_satellite(players):
    assert_row_contains(
        players["Зоя"],
        seat_position="button",
        preflop_actions=[["shows", ""]],
        revealed_cards=["7h", None],
        hand_result="won without showdown",
        uncalled_returned=30,
        bounty_won=0.5,
        final_rank=1,
        prize=11,
    )
    assert_row_contains(
        players["b.b*"],
        posted_blind=20,
        ante_all_in=False,
        preflop_actions=[["", ""]],
        final_rank=0,
    )


def test_actions_without_trailing_space_are_parsed_only_in_lenient_mode(spark, players):
    assert players["folded [x] won"]["turn_actions"] == [["", ""]]
    lenient_df = parse_players(
        parse_hands(
            create_logs_df(spark, delivery(1, KNOCKOUT_LOG)), PLAYER_SOURCE_FIELDS
        ),
        lenient=True,
    )
    row = collect_rows(
        lenient_df.filter("seat = 5").select("flop_actions", "turn_actions")
    )[0]
    assert row == {
        "flop_actions": [["checks", ""], ["calls", "100"]],
        "turn_actions": [["checks", ""]],
    }


def test_lost_actions_match_actions_recovered_by_restoring_trailing_spaces(
    results, data_dir
):
    def count_actions(file: dict) -> int:
        unique_hands = (hand for hand in read_hands(file) if not hand["is_repeat"])
        return sum(
            len(player["action_lines"])
            for hand in unique_hands
            for player in hand["players"]
        )

    expected = []
    for file in (
        file
        for file in validate_files(read_table_rows(data_dir, "hand_logs"))
        if file["rows"]
    ):
        repaired_count = count_actions(
            {
                **file,
                "raw_bytes": re.sub(
                    rb"(: \w+)(?=[\r\n]|$)", rb"\1 ", file["raw_bytes"]
                ),
            }
        )
        if repaired_count > count_actions(file):
            expected.append(
                {
                    **file,
                    "actions": repaired_count,
                    "lost_actions": repaired_count - count_actions(file),
                }
            )
    actual = results["trimmed_log_actions"].result()
    assert_same_rows(actual, select_columns(expected, actual[0]))


def test_split_log_hands_matches_reference_parser(results, hands):
    actual = results["split_log_hands"].result()
    assert_same_rows(actual, select_columns(hands, actual[0]))


@pytest.mark.parametrize("name", PER_HAND_QUERIES + PER_PLAYER_QUERIES)
def test_parsed_values_match_reference_parser(name, results, hands):
    expected = [hand for hand in hands if not hand["is_repeat"]]
    if name in PER_PLAYER_QUERIES:
        expected = [
            {**hand, **player} for hand in expected for player in hand["players"]
        ]
    actual = results[name].result()
    assert_same_rows(actual, select_columns(expected, actual[0]))


def test_knockout_ledger_deduplicates_and_preserves_log_order(spark):
    split_bounty_line = "ann wins £1 for splitting the elimination of to be and their own bounty increases by £1 to £3\n"
    first_log = (
        KNOCKOUT_LOG.replace("Ann wins", split_bounty_line + "Ann wins") + SATELLITE_LOG
    )
    logs_df = create_logs_df(
        spark,
        delivery(1, first_log),
        delivery(2, KNOCKOUT_LOG.replace("$0.36 for", "$9 for")),
    )
    ledger_df = knockout_ledger(
        parse_hands(logs_df, ["tourn_id", "hand_id", *LEDGER_SOURCE_FIELDS])
    )
    assert sorted(tuple(row) for row in ledger_df.collect()) == [
        (77, 501, 1, "ann", "to be", "split", 1, 3),
        (77, 501, 2, "Ann", "Ann (2)", "progressive", 0.36, 0.72),
        (88, 601, 1, "Зоя", "b.b*", "regular", 0.5, None),
    ]


def test_knockout_ledger_totals_match_bounties_won(results, done_files):
    first_file_by_hand = {}
    expected = {}
    actual = Counter()
    for row in (row for file in done_files for row in file["rows"]):
        hand_key = row["tourn_id"], row["hand_id"]
        is_included = (
            "Unknown" not in hand_key
            and first_file_by_hand.setdefault(hand_key, row["file_id"])
            == row["file_id"]
        )
        if is_included and row["bounty_won"] is not None:
            expected[*map(int, hand_key), row["player"]] = row["bounty_won"]
    for award in results["knockout_ledger"].result():
        actual[award["tourn_id"], award["hand_id"], award["hunter"]] += award["cash"]
    assert dict(actual) == pytest.approx(expected)


def test_order_audit_matches_reference_implementation(results, hands, done_files):
    rows = [
        {**row, "tourn_id": str(row["file_id"]), "source_file": ""}
        for file in done_files
        for row in file["rows"]
        if "Unknown" not in (row["tourn_id"], row["hand_id"])
    ]
    antes = {
        (row["file_id"], int(row["hand_id"]), row["player"]): row["posted_ante"]
        for row in rows
    }
    totals = {
        (event["tourn_id"], event["hand_id"], event["action_order"]): event[
            "total_value"
        ]
        for event in run_reference_query_on_rows("replay_bet_amounts", rows)
    }
    replayed_by_hand = defaultdict(dict)
    for event in sorted(
        run_reference_query_on_rows("order_hand_events", rows),
        key=lambda event: event["action_order"],
    ):
        hand_key = event["tourn_id"], event["hand_id"]
        total = totals[*hand_key, event["action_order"]]
        ante = antes[*hand_key, event["player"]] or 0
        if event["action_index"]:
            committed = total and total - ante * (event["street"] == "preflop")
            replayed_by_hand[hand_key][
                event["player"], event["street"], event["action_index"]
            ] = committed

    logged_hands = {
        (hand["file_id"], hand["hand_id"]): hand
        for hand in hands
        if not hand["is_repeat"]
    }
    expected = []
    for file_id, hand_id in {key[:2] for key in antes}:
        lines = sorted(
            line
            for player in logged_hands[file_id, str(hand_id)]["players"]
            for line in player["action_lines"]
        )
        replayed = replayed_by_hand[file_id, hand_id]
        mismatch_positions = [
            n
            for n, (line, key) in enumerate(zip(lines, replayed, strict=True), 1)
            if line[2:5] != key
        ]
        raise_lines = [line for line in lines if line[5] is not None]
        expected.append(
            {
                "file_id": file_id,
                "hand_id": hand_id,
                "actions": len(lines),
                "first_difference": min(mismatch_positions, default=None),
                "raise_lines": len(raise_lines),
                "raise_mismatches": sum(
                    line[5] != replayed[line[2:5]] for line in raise_lines
                ),
            }
        )
    assert any(row["first_difference"] for row in expected) and any(
        row["raise_mismatches"] for row in expected
    )
    assert_same_rows(
        select_columns(results["rebuilt_order_versus_log"].result(), expected[0]),
        expected,
    )


def create_journal_df(spark, *sessions: tuple[int, list[str]]):
    rows = [
        {
            "session_id": f"s{day}",
            "started_at": datetime(2024, 6, day),
            "folder": "home",
            "log_name": "fail.txt",
            "line_no": line_no,
            "line_text": line_text,
        }
        for day, lines in sessions
        for line_no, line_text in enumerate(lines, start=1)
    ]
    return create_small_df(spark, rows, JOURNAL_SCHEMA)


def test_journal_ignores_truncated_and_duplicate_lines(spark):
    journal_df = create_journal_df(
        spark,
        (
            1,
            [
                "   DONE: HHa.txt",
                "   DONE: HHa.txt",
                "   DONE: HHb.t",
                "  more (text))",
            ],
        ),
        (
            2,
            [
                "   FAIL: HHa.txt (OSError: see HHc.txt (KeyError: x))",
                "   FAIL: HHd.txt (2).txt (OSError: x)",
            ],
        ),
    )
    assert [tuple(row) for row in get_latest_file_status(journal_df).collect()] == [
        ("home", "HHa.txt", 1, 1, datetime(2024, 6, 2), "failed", "OSError")
    ]


def test_resume_decisions_use_only_sessions_after_file_arrival(spark):
    journal_df = create_journal_df(
        spark, (4, ["   DONE: HHa.txt", "   FAIL: HHb.txt (2).txt (OSError: x)"])
    )
    file_names = {
        1: "HHa.txt",
        2: "HHb.txt (2).txt",
        3: "HHa.txt",
        4: "HHa.txt",
        0: "HHc.txt",
        -1: "notes.txt",
    }
    logs_df = create_logs_df(
        spark, *(delivery(file_id, "", name) for file_id, name in file_names.items())
    )
    decisions = {
        row.file_id: row.decision
        for row in get_resume_decisions(logs_df, journal_df).collect()
    }
    assert decisions == {0: "new", 1: "skip", 2: "retry", 3: "skip", 4: "new"}

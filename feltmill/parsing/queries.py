"""Queries that expose each parsing stage for the raw logs in a data folder. Files that fail conversion
are included unless noted otherwise, which makes these queries useful for debugging failures.
"""

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.clock import OFFSET_MINUTES
from feltmill.functions.sql import add_columns, literal, explode_structs
from feltmill.parsing import grammar, knockouts
from feltmill.parsing.convert import parse_valid_hands, drop_name_collisions
from feltmill.parsing.hands import parse_hands
from feltmill.parsing.journal import get_latest_file_status
from feltmill.parsing.players import PLAYER_SOURCE_FIELDS, parse_players
from feltmill.parsing.split import with_raw_hands
from feltmill.schema import ACTION_COLUMNS, ALL_IN_COLUMNS, BOARD_SIZES
from feltmill.sources.tables import convert_journal, hand_logs

_LOG_HAND_KEY = ("file_id", "hand_no")
_LOG_PLAYER_KEY = (*_LOG_HAND_KEY, "seat_line", "player")


def split_log_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged hand with its size, flagging duplicates logged after a reconnection."""
    raw_hands = with_raw_hands(hand_logs(spark, data_dir)).selectExpr(
        "file_id", explode_structs("pieces")
    )
    return raw_hands.selectExpr(
        *_LOG_HAND_KEY,
        "hand_id",
        "is_repeat",
        f"regexp_count(hand_text, {literal(grammar.SECTION_BREAK)}) AS sections",
        "length(hand_text) AS chars",
    )


def parse_hand_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tournament, table, level, blinds, ante and owner's cards from each hand's own text."""
    game_fields = ("hand_id", "tourn_id", "buy_in", "modality", "level_label", "blinds")
    table_fields = (
        "table_size",
        "table_id",
        "ante",
        "playing",
        "owner_name",
        "owner_cards",
    )
    return parse_hands(hand_logs(spark, data_dir), [*game_fields, *table_fields])


def parse_hand_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each hand's start time in fixed UTC+1 and the owner's time zone, with the offset between them."""
    times = parse_hands(
        hand_logs(spark, data_dir),
        ["hand_time_cet", "hand_time_local", "hand_timezone"],
    )
    return add_columns(times, offset_minutes=OFFSET_MINUTES)


def parse_boards_and_pots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each hand's community cards, total pot, rake, and main and side pots."""
    return parse_hands(
        hand_logs(spark, data_dir),
        [*BOARD_SIZES, "total_pot_log", "rake", "pot_breakdown"],
    )


def parse_seats_and_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each seated player's seat, stack, bounty, forced bets and position."""
    return _players(spark, data_dir).select(
        *_LOG_PLAYER_KEY,
        *(
            "seat",
            "start_stack",
            "bounty",
            "posted_ante",
            "posted_blind",
            "seat_position",
        ),
    )


def parse_player_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each seated player's actions and all-in flags per street."""
    return _players(spark, data_dir).select(
        *_LOG_PLAYER_KEY, *ACTION_COLUMNS, *ALL_IN_COLUMNS
    )


def parse_hand_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each seated player's hand result, revealed cards, winnings and returned uncalled bets."""
    return _players(spark, data_dir).select(
        *_LOG_PLAYER_KEY,
        *(
            "hand_result",
            "revealed_cards",
            "card_combination",
            "balance",
            "uncalled_returned",
        ),
    )


def parse_finishes_and_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the finishing place, prize and bounties awarded to each seated player in each hand."""
    return _players(spark, data_dir).select(
        *_LOG_PLAYER_KEY, "final_rank", "prize", "bounty_won"
    )


def knockout_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the knockouts and their bounties, using only files that convert successfully."""
    logs = drop_name_collisions(hand_logs(spark, data_dir))
    return knockouts.knockout_ledger(
        parse_valid_hands(logs, knockouts.LEDGER_SOURCE_FIELDS)
    )


def journal_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's latest status from the logs of all conversion sessions."""
    return get_latest_file_status(convert_journal(spark, data_dir))


def _players(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_players(parse_hands(hand_logs(spark, data_dir), PLAYER_SOURCE_FIELDS))

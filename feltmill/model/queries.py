"""Queries that build the model's tables and intermediate stages from a data directory's archive."""

from pyspark.sql import DataFrame, SparkSession

from feltmill.model import dimensions, fact
from feltmill.model.events import IS_EVENT, explode_events, build_ordered_events
from feltmill.model.net import compute_player_results
from feltmill.model.replay import replay_events
from feltmill.model.rows import kept_rows, usable_rows
from feltmill.operators.firsts import first_with_copies
from feltmill.schema import FILE_ORDER, HAND_KEY, PLAYER_HAND_KEY
from feltmill.sources.tables import player_hands


def dedup_player_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per player and hand, with the number of copies found."""
    rows = usable_rows(player_hands(spark, data_dir)).select(
        *PLAYER_HAND_KEY, "owner_name", *FILE_ORDER, "seat", "hand_result"
    )
    return first_with_copies(rows, PLAYER_HAND_KEY, FILE_ORDER)


def explode_hand_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post or action, with the amount as logged."""
    events = explode_events(kept_rows(player_hands(spark, data_dir))).filter(IS_EVENT)
    return events.select(*PLAYER_HAND_KEY, "street", "action_index", "verb", "amount")


def order_hand_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hand's events in play order, with the big blind and button seats that determine it."""
    events = build_ordered_events(player_hands(spark, data_dir)).filter(IS_EVENT)
    event_columns = ("action_order", "street", "action_index", "verb")
    return events.select(
        *HAND_KEY, *event_columns, "player", "seat", "big_blind_seat", "button_seat"
    )


def replay_bet_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chips added by each event, with the running pot and the remaining stack."""
    events = replay_events(player_hands(spark, data_dir)).filter(IS_EVENT)
    amount_columns = ("added_value", "total_value", "total_pot", "stack_after")
    return events.select(
        *HAND_KEY, "action_order", "street", "player", "verb", *amount_columns
    )


def street_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best combination on each street for the owner's cards and any revealed cards."""
    return fact.compute_street_combinations(player_hands(spark, data_dir))


def fact_player_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table."""
    return fact.fact_player_action(player_hands(spark, data_dir))


def dim_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tournament dimension."""
    return dimensions.dim_tournament(player_hands(spark, data_dir))


def dim_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hand dimension."""
    return dimensions.dim_hand(player_hands(spark, data_dir))


def dim_final_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final-rank dimension."""
    return dimensions.dim_final_rank(player_hands(spark, data_dir))


def player_hand_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's net result per settled hand, in chips and in big blinds."""
    results = compute_player_results(player_hands(spark, data_dir)).filter("settled")
    return results.select(
        *PLAYER_HAND_KEY, "invested", "net_chips", "net_bb", "stack_bb"
    )

"""Owners' results by starting hand and hand combination."""

from pyspark.sql import DataFrame

from feltmill.functions.cards import RANKS, is_card, rank_value
from feltmill.functions.play import VPIP, position_name, won
from feltmill.functions.sql import aliased, add_columns, named
from feltmill.model.hands import HAND
from feltmill.model.net import BB_PER_100, compute_player_results
from feltmill.operators.firsts import first_per_key


def starting_hand_results(rows: DataFrame) -> DataFrame:
    """Compute hands played, hands won and win rate per owner and starting hand (``AKs``, ``T9o``, ``77``)."""
    first_card = "get(owner_cards, 0)"
    second_card = "get(owner_cards, 1)"
    owner_hands = compute_player_results(rows).filter(
        f"""settled AND player = owner_name AND size(owner_cards) = 2
        AND {is_card(first_card)} AND {is_card(second_card)} AND {first_card} <> {second_card}"""
    )
    ranks = f"{rank_value(first_card)}, {rank_value(second_card)}"
    holding = f"""concat(
        substring('{RANKS}', greatest({ranks}), 1),
        substring('{RANKS}', least({ranks}), 1),
        CASE
            WHEN left({first_card}, 1) = left({second_card}, 1) THEN ''
            WHEN right({first_card}, 1) = right({second_card}, 1) THEN 's'
            ELSE 'o'
        END)"""
    return (
        add_columns(owner_hands, holding=holding)
        .groupBy("owner_name", "holding")
        .agg(
            *named(
                hands="count(*)",
                played=f"count_if({VPIP})",
                won=f"count_if({won()})",
                bb_per_100=BB_PER_100,
            )
        )
    )


def result_cube(fact: DataFrame) -> DataFrame:
    """Aggregate owners' hands by result, combination at their last action and position, with subtotals."""
    owner_events = fact.filter("player = owner_name")
    dimensions = {
        "hand_result": "hand_result",
        "combination": "coalesce(owner_combination, 'unknown')",
        "seat_position": position_name("seat_position"),
    }
    last_events = first_per_key(
        owner_events, [*HAND, "player"], ["action_order DESC"]
    ).selectExpr(*aliased(**dimensions, is_win=won(), takings="coalesce(balance, 0D)"))
    cube = last_events.cube(*dimensions).agg(
        *named(hands="count(*)", wins="count_if(is_win)", collected="sum(takings)")
    )
    return cube.selectExpr(
        *(f"coalesce({name}, 'all') AS {name}" for name in dimensions),
        "hands",
        "wins",
        "wins / hands AS win_rate",
        "collected",
    )

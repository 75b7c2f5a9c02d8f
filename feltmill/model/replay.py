"""Replay a hand's betting to compute the chips each event adds to the pot.

Logs record a call as the chips added, but a bet or raise as the increment over the highest
commitment on the street. That level depends on all earlier wagers, including short all-in blinds,
so it cannot be computed with a running sum. Only raises need it: each aggregates the few preceding
wagers on its street, and all other amounts are derived from running sums.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feltmill.functions.play import AGGRESSIVE, WAGERS, is_one_of
from feltmill.functions.sql import (
    FULL_PARTITION_FRAME,
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    add_columns,
    over,
    struct,
)
from feltmill.model.events import (
    PLAY_ORDER,
    POSTS,
    POSTS_ANTE,
    action_order,
    explode_events,
    with_play_order,
)
from feltmill.model.hands import HAND, partition_by_hand
from feltmill.schema import STREETS

_MOVES_CHIPS = is_one_of("verb", [*POSTS, *WAGERS])
_COMMITS_CHIPS = f"{_MOVES_CHIPS} AND verb <> '{POSTS_ANTE}' AND amount IS NOT NULL"
_IS_BET_OR_RAISE = is_one_of("verb", AGGRESSIVE)


def _bet_or_raise_cost_expr(preceding_wagers: str) -> str:
    """Return SQL for the cost of a bet or raise: bet level plus increment, minus the player's commitment."""
    commitment = (
        "if(w.is_step, state.level, coalesce(state.held[w.player_no], 0D)) + w.amount"
    )
    other_commitments = "map_filter(state.held, (who, chips) -> who <> w.player_no)"
    initial_state = struct(level="0D", held="CAST(map() AS map<int, double>)")
    next_state = struct(
        level=f"greatest(state.level, {commitment})",
        held=f"map_concat({other_commitments}, map(w.player_no, {commitment}))",
    )
    return f"""aggregate(
        {preceding_wagers}, {initial_state}, (state, w) -> {next_state},
        state -> state.level + amount - coalesce(state.held[player_no], 0D))"""


def with_amounts(
    events: DataFrame, hand: Sequence[str] = HAND, along: Sequence[str] = ()
) -> DataFrame:
    """Add ``action_order`` and the replayed amounts to events that already have play order columns.

    ``added_value`` is the chips the event added, ``total_value`` the player's total on the street
    (including the ante preflop), ``paid`` their total in the hand, ``stack_after`` their remaining
    stack and ``total_pot`` the running pot. For a wager with no amount, all five are null and later
    events are unaffected. Uncalled bets are not refunded.

    Sorts and windows copy rows field by field, so the passthrough columns in ``along`` are packed into one struct.
    """
    if along:
        packed = add_columns(events, _along=struct(*along)).drop(*along)
        return with_amounts(packed, hand).select("*", "_along.*").drop("_along")
    street_keys = [*hand, PLAY_ORDER[0]]
    turn_order = PLAY_ORDER[1:]
    wager_expr = f"if({_COMMITS_CHIPS}, {struct('player_no', 'amount', is_step=_IS_BET_OR_RAISE)}, NULL)"
    with_wagers = add_columns(
        events,
        _wagers=f"collect_list({wager_expr}) {over(street_keys, turn_order, FULL_PARTITION_FRAME)}",
        _earlier=f"count_if({_COMMITS_CHIPS}) {over(street_keys, turn_order, PRECEDING_ROWS_FRAME)}",
    )
    with_added_value = add_columns(
        with_wagers,
        added_value=f"""CASE
            WHEN {_IS_BET_OR_RAISE} AND _earlier > 0 THEN {_bet_or_raise_cost_expr("slice(_wagers, 1, _earlier)")}
            WHEN {_MOVES_CHIPS} THEN amount
            ELSE 0D
        END""",
    ).drop("_wagers", "_earlier")

    def null_if_amount_missing(expr: str) -> str:
        return f"if(added_value IS NULL, NULL, {expr})"

    # Each window copies every row, so all running sums share two windows: per hand and per player.
    with_pot = add_columns(
        with_added_value,
        action_order=action_order(hand),
        total_pot=null_if_amount_missing(
            f"sum(added_value) {over(hand, PLAY_ORDER, CUMULATIVE_FRAME)}"
        ),
    )
    player_window = over([*hand, "player_no"], ["action_order"], CUMULATIVE_FRAME)
    street_cases = " ".join(
        f"WHEN {street_no} THEN sum(if(street_no = {street_no}, added_value, NULL)) {player_window}"
        for street_no in range(len(STREETS))
    )
    with_totals = add_columns(
        with_pot,
        paid=null_if_amount_missing(f"sum(added_value) {player_window}"),
        total_value=null_if_amount_missing(f"CASE street_no {street_cases} END"),
    )
    return add_columns(with_totals, stack_after="start_stack - paid")


def replay_events(rows: DataFrame, hands: str = "true") -> DataFrame:
    """Return the events of :func:`~feltmill.model.events.build_ordered_events` with replayed amounts.

    ``hands`` is a SQL filter condition and may use window functions over the whole hand.
    """
    filtered = (
        add_columns(partition_by_hand(rows), _chosen=hands)
        .filter("_chosen")
        .drop("_chosen")
    )
    return with_amounts(with_play_order(explode_events(filtered)))

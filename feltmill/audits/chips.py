"""Chip reconciliation within each hand and between consecutive hands."""

from pyspark.sql import DataFrame

from feltmill.functions.numbers import array_sum
from feltmill.functions.play import won
from feltmill.functions.sql import (
    PRECEDING_ROWS_FRAME,
    aliased,
    add_columns,
    named,
    struct,
)
from feltmill.model.hands import HAND, partition_by_hand
from feltmill.model.net import (
    POT_DIFFERENCE,
    POT_STATUS,
    POT_TOTALS,
    TOLERANCE,
    compute_player_results,
)
from feltmill.model.replay import replay_events
from feltmill.operators.running import with_running_aggregates
from feltmill.schema import FILE_ORDER, HAND_KEY, PLAYER_HAND_KEY


def reconcile_pots(rows: DataFrame) -> DataFrame:
    """Compare each hand's replayed pot, minus uncalled bets, with the pot reported by the site."""
    events = replay_events(rows)
    hands = events.groupBy(*HAND, "returned", "reported_pot").agg(*named(**POT_TOTALS))
    return hands.selectExpr(
        *HAND_KEY,
        "replayed_pot",
        "returned",
        *aliased(
            total_pot_log="reported_pot", difference=POT_DIFFERENCE, status=POT_STATUS
        ),
    )


def reconcile_payouts(rows: DataFrame) -> DataFrame:
    """Check that each hand's reported pot equals both the sum of its main and side pots and its payouts plus rake."""
    summary_struct = struct("total_pot_log", "rake", "pot_breakdown")
    hands = (
        partition_by_hand(rows)
        .groupBy(*HAND)
        .agg(
            *named(
                summary=f"min_by({summary_struct}, {struct(*FILE_ORDER)})",
                winners=f"CAST(count_if({won()}) AS int)",
                paid_out="sum(coalesce(balance, 0D))",
            )
        )
    )

    def matches_reported_pot(amount: str) -> str:
        return f"abs({amount} - summary.total_pot_log) < {TOLERANCE}"

    hand_totals = add_columns(
        hands, breakdown_sum=f"coalesce({array_sum('summary.pot_breakdown')}, 0D)"
    )
    return hand_totals.selectExpr(
        *HAND_KEY,
        "summary.total_pot_log",
        "size(summary.pot_breakdown) AS pots",
        "breakdown_sum",
        "winners",
        "paid_out",
        f"{matches_reported_pot('breakdown_sum')} AS breakdown_ok",
        f"{matches_reported_pot('paid_out + coalesce(summary.rake, 0D)')} AS payout_ok",
    )


def find_stack_discontinuities(rows: DataFrame) -> DataFrame:
    """Find hands where a player's starting stack differs from their previous hand's ending stack.

    A discontinuity after the player finished the tournament is a re-entry; any other suggests missing hands.
    """
    stacks = compute_player_results(rows).selectExpr(
        *PLAYER_HAND_KEY,
        "start_stack",
        "final_rank",
        "start_stack + net_chips AS end_stack",
    )
    stacks_with_previous = with_running_aggregates(
        stacks,
        ["tourn_id", "player"],
        ["hand_id"],
        maxima={"previous": struct("hand_id", "end_stack", "final_rank")},
        frame=PRECEDING_ROWS_FRAME,
    )
    return stacks_with_previous.filter(
        f"abs(start_stack - previous.end_stack) >= {TOLERANCE}"
    ).selectExpr(
        *PLAYER_HAND_KEY,
        "previous.hand_id AS previous_hand_id",
        "previous.end_stack AS expected_stack",
        "start_stack",
        "if(previous.final_rank >= 0, 're_entry', 'unexplained') AS kind",
    )

"""Find each owner's costliest decisions by benchmarking against winning players in the same spots."""

from pyspark.sql import DataFrame

from feltmill.functions.play import (
    AGGRESSIVE,
    DECISIONS,
    is_one_of,
    position_name,
    stack_band,
)
from feltmill.functions.sql import (
    PRECEDING_ROWS_FRAME,
    add_columns,
    named,
    over,
    struct,
)
from feltmill.model.events import ONCE_PER_PLAYER
from feltmill.model.hands import HAND
from feltmill.model.net import build_settled_events
from feltmill.operators.firsts import top_n_per_key
from feltmill.operators.joins import lookup_join, semi_join_keys
from feltmill.sources.scratch import materialize, materialize_with_count

SPOT = ("street", "position", "facing", "stack_band")
ACTION_GROUPS = {
    "fold": ["folds"],
    "passive": ["checks", "calls"],
    "attack": AGGRESSIVE,
}

# A winning player has a positive result over at least this many settled hands.
MIN_WINNER_HANDS = 30

# Minimum number of decisions needed to evaluate a spot, for both the owner and the winning players.
MIN_DECISIONS = 5

# Shrinkage strength: a difference measured over this many decisions gets a weight of 0.5.
PRIOR_DECISIONS = 20

_SUM_COLUMNS = ("decisions", "gained_bb", *ACTION_GROUPS)


def owner_leaks(rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each owner's costliest spots.

    A spot is a street, a position, a stack depth and the action faced: ``no bet``, a ``bet``
    (preflop, the first raise) or a ``raise``. A decision's gain is the player's stack at the end of the
    hand minus their stack before the decision, so chips already in the pot are a sunk cost.

    ``cost_bb`` is the owner's total shortfall in the spot relative to the other winning players,
    shrunk toward 0 when either sample is small. ``overplays`` is the action group whose frequency for
    the owner most exceeds that of the winners.
    """
    spots = materialize(_aggregate_player_spots(rows))
    winners = (
        spots.groupBy("player")
        .agg(*named(hands="sum(hands)", net_bb="sum(net_bb)"))
        .filter(f"hands >= {MIN_WINNER_HANDS} AND net_bb > 0")
        .selectExpr("player", "true AS is_winner")
    )
    spots = lookup_join(spots.filter("decisions > 0"), winners, ["player"])
    benchmark = (
        spots.filter("is_winner")
        .groupBy(*SPOT)
        .agg(*named(**{f"all_{name}": f"sum({name})" for name in _SUM_COLUMNS}))
    )
    owners, owner_count = materialize_with_count(
        rows.selectExpr("owner_name AS player").distinct()
    )
    owner_spots = add_columns(
        lookup_join(
            semi_join_keys(spots, owners, owner_count), benchmark, SPOT, "inner"
        ),
        **{
            f"their_{name}": f"all_{name} - if(is_winner, {name}, 0)"
            for name in _SUM_COLUMNS
        },
    ).filter(f"least(decisions, their_decisions) >= {MIN_DECISIONS}")

    def owner_mean(name: str) -> str:
        return f"try_divide({name}, decisions)"

    def winners_mean(name: str) -> str:
        return f"try_divide(their_{name}, their_decisions)"

    sample_size = "least(decisions, their_decisions)"
    shrinkage_factor = f"{sample_size} / ({sample_size} + {PRIOR_DECISIONS})"
    rate_diffs = (
        struct(excess=f"{owner_mean(group)} - {winners_mean(group)}", play=f"'{group}'")
        for group in ACTION_GROUPS
    )
    metric_exprs = {
        "cost_bb": f"decisions * ({winners_mean('gained_bb')} - {owner_mean('gained_bb')}) * {shrinkage_factor}",
        "mean_bb": owner_mean("gained_bb"),
        "winners_mean_bb": winners_mean("gained_bb"),
        "fold_share": owner_mean("fold"),
        "winners_fold_share": winners_mean("fold"),
        "attack_share": owner_mean("attack"),
        "winners_attack_share": winners_mean("attack"),
        "overplays": f"greatest({', '.join(rate_diffs)}).play",
    }
    leaks = add_columns(owner_spots, **metric_exprs).filter("round(cost_bb, 6) > 0")
    ranked = top_n_per_key(
        leaks, ["player"], ["round(cost_bb, 6) DESC", *SPOT], top_n, "leak_rank"
    )
    return ranked.selectExpr(
        "player AS owner_name", "leak_rank", *SPOT, "decisions", *metric_exprs
    )


def _aggregate_player_spots(rows: DataFrame) -> DataFrame:
    """Aggregate decisions per player and spot, attributing hand totals to the spot where the hand began."""
    preceding_window = over(
        [*HAND, "street_no"], ["action_order"], PRECEDING_ROWS_FRAME
    )
    prior_aggressive_count = (
        f"count_if({is_one_of('verb', AGGRESSIVE)}) {preceding_window}"
    )
    events = add_columns(
        build_settled_events(rows),
        position=position_name("seat_position"),
        facing=f"CASE {prior_aggressive_count} WHEN 0 THEN 'no bet' WHEN 1 THEN 'bet' ELSE 'raise' END",
        stack_band=stack_band("stack_bb"),
    )
    is_decision = is_one_of("verb", DECISIONS)
    return events.groupBy("player", *SPOT).agg(
        *named(
            hands=f"count_if({ONCE_PER_PLAYER})",
            net_bb=f"sum(if({ONCE_PER_PLAYER}, net_bb, 0))",
            decisions=f"count_if({is_decision})",
            gained_bb=f"sum(if({is_decision}, (net_chips + paid - added_value) / big_blind, 0))",
            **{
                group: f"count_if({is_one_of('verb', verbs)})"
                for group, verbs in ACTION_GROUPS.items()
            },
        )
    )

"""Net result per player and hand, for hands whose replayed pot reconciles with the reported pot."""

from pyspark.sql import DataFrame

from feltmill.functions.play import VPIP
from feltmill.functions.sql import add_columns, over
from feltmill.model.dimensions import dim_hand
from feltmill.model.events import ONCE_PER_PLAYER
from feltmill.model.hands import HAND
from feltmill.model.replay import replay_events
from feltmill.schema import HAND_KEY, OWNER_HAND_KEY

# Amounts that differ by less than half a cent are treated as equal.
TOLERANCE = 0.005

# Per-hand aggregates over replayed events, and the reconciliation status derived from them.
POT_TOTALS = {
    "replayed_pot": "sum(coalesce(added_value, 0D))",
    "lacks_amount": "max(added_value IS NULL)",
}
POT_DIFFERENCE = "replayed_pot - returned - reported_pot"
POT_STATUS = f"""CASE
    WHEN reported_pot IS NULL OR lacks_amount THEN 'unknown'
    WHEN abs({POT_DIFFERENCE}) < {TOLERANCE} THEN 'ok'
    ELSE 'mismatch'
END"""

BB_PER_100 = "100 * avg(net_bb)"


def with_net_results(events: DataFrame) -> DataFrame:
    """Add the player's result for the hand to each replayed event.

    ``invested`` is the player's total contribution, ``net_chips`` and ``net_bb`` their net result,
    and ``stack_bb`` their starting stack. A hand is ``settled`` if its pot reconciles and it has a
    big blind; otherwise the net results would be unreliable and are set to null.
    """
    total_exprs = {
        name: f"{agg_expr} {over(HAND)}" for name, agg_expr in POT_TOTALS.items()
    }
    reconciled = add_columns(
        add_columns(events, **total_exprs),
        settled=f"{POT_STATUS} = 'ok' AND big_blind > 0",
    )
    with_invested = add_columns(
        reconciled, invested=f"sum(added_value) {over([*HAND, 'player_no'])}"
    )
    net_expr = "coalesce(balance, 0D) + coalesce(uncalled_returned, 0D) - invested"
    return add_columns(
        with_invested,
        net_chips=f"if(settled, {net_expr}, NULL)",
        net_bb=f"if(settled, ({net_expr}) / big_blind, NULL)",
        stack_bb="if(big_blind > 0, start_stack / big_blind, NULL)",
    )


def build_settled_events(rows: DataFrame, hand_filter: str = "true") -> DataFrame:
    """Return the replayed events of settled hands, with each player's net result."""
    return with_net_results(replay_events(rows, hand_filter)).filter("settled")


def compute_player_results(rows: DataFrame) -> DataFrame:
    """Return the deduplicated rows with the :func:`with_net_results` columns, still partitioned by hand."""
    return with_net_results(replay_events(rows)).filter(ONCE_PER_PLAYER)


def compute_owner_results(rows: DataFrame) -> DataFrame:
    """Return the hand dimension with the owner's ``net_chips``, ``net_bb`` and ``vpip``.

    All three are null if the hand is not settled or the owner is not seated in it. Deduplication
    may keep the owner's row from another owner's log, so the join matches on nickname.
    """
    results = compute_player_results(rows).filter("settled")
    owner_results = results.selectExpr(
        "player AS owner_name", *HAND_KEY, "net_chips", "net_bb", f"{VPIP} AS vpip"
    )
    return dim_hand(rows).join(owner_results, list(OWNER_HAND_KEY), "left")

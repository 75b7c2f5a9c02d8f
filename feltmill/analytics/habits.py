"""Owners' playing habits: sessions, fatigue, multi-tabling and time zones."""

from pyspark.sql import DataFrame

from feltmill.functions.clock import (
    OFFSET_MINUTES,
    intervals_since_epoch,
    intervals_between,
)
from feltmill.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    add_columns,
    named,
    over,
    struct,
)
from feltmill.model.net import BB_PER_100, compute_owner_results
from feltmill.operators.joins import lookup_join
from feltmill.operators.running import with_running_aggregates
from feltmill.schema import HAND_KEY, OWNER_HAND_KEY, OWNER_TOURNAMENT_KEY
from feltmill.sources.scratch import materialize

# Inactivity timeout: a longer gap between two hands starts a new session.
SESSION_GAP = "30 MINUTE"

SLOT_KEY = ("owner_name", "slot")
SESSION_KEY = ("owner_name", "session_start")


def time_slot_index(timestamp: str) -> str:
    """Return SQL for the index of the time slot, of length ``SESSION_GAP``, that contains a timestamp."""
    return intervals_since_epoch(timestamp, SESSION_GAP)


def play_sessions(hands: DataFrame) -> DataFrame:
    """Sessionize (owner_name, tourn_id, hand_time_cet) rows by owner.

    Hands in the same slot always share a session, so they are pre-aggregated by slot. The window that
    detects gaps is then bounded by the time range rather than by the number of hands an owner played.
    """
    slotted = hands.selectExpr(
        *OWNER_TOURNAMENT_KEY,
        "hand_time_cet",
        f"{time_slot_index('hand_time_cet')} AS slot",
    )
    agg_exprs = named(
        first="min(hand_time_cet)", last="max(hand_time_cet)", hands="count(*)"
    )
    spans = materialize(slotted.groupBy(*SLOT_KEY, "tourn_id").agg(*agg_exprs))
    return (
        lookup_join(spans, _sessionize_slots(spans, "first", "last"), SLOT_KEY)
        .groupBy(*SESSION_KEY)
        .agg(
            *named(
                session_end="max(last)",
                hands="sum(hands)",
                tournaments="count(DISTINCT tourn_id)",
            )
        )
    )


def _sessionize_slots(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return the ``session_start`` for every slot in which an owner played."""
    slots = spans.groupBy(*SLOT_KEY).agg(
        *named(first=f"min({start_col})", last=f"max({end_col})")
    )
    previous_end = f"lag(last) {over(['owner_name'], ['slot'])}"
    slots_with_starts = add_columns(
        slots,
        opens_at=f"if(first <= {previous_end} + INTERVAL {SESSION_GAP}, NULL, first)",
    )
    latest_start = f"max(opens_at) {over(['owner_name'], ['slot'], CUMULATIVE_FRAME)}"
    return slots_with_starts.selectExpr(*SLOT_KEY, f"{latest_start} AS session_start")


def fatigue_stats(rows: DataFrame) -> DataFrame:
    """Compute owners' VPIP and win rate by local hour and elapsed session time."""
    hands = materialize(
        compute_owner_results(rows).selectExpr(
            "owner_name",
            "hand_time_cet",
            "vpip",
            "net_bb",
            f"{time_slot_index('hand_time_cet')} AS slot",
            "coalesce(hour(hand_time_local), -1) AS local_hour",
        )
    )
    sessions = _sessionize_slots(hands, "hand_time_cet", "hand_time_cet")
    session_hands = add_columns(
        lookup_join(hands.filter("net_bb IS NOT NULL"), sessions, SLOT_KEY),
        half_hours_played=f"CAST({intervals_between('session_start', 'hand_time_cet', '30 MINUTE')} AS int)",
    )
    return session_hands.groupBy("local_hour", "half_hours_played").agg(
        *named(
            owners="count(DISTINCT owner_name)",
            hands="count(*)",
            vpip_rate="count_if(vpip) / count(*)",
            bb_per_100=BB_PER_100,
        )
    )


def multi_tabling_winrates(rows: DataFrame) -> DataFrame:
    """Compute each owner's win rate by number of concurrent tournaments.

    Uses a sweep line over each owner's tournament start and end times to avoid a range join between
    hands and tournaments.
    """
    hands = materialize(
        compute_owner_results(rows).select(
            *OWNER_TOURNAMENT_KEY, "hand_time_cet", "net_bb"
        )
    )
    spans = hands.groupBy(*OWNER_TOURNAMENT_KEY).agg(
        *named(first="min(hand_time_cet)", last="max(hand_time_cet)")
    )
    boundaries = spans.selectExpr(
        "owner_name", "stack(2, first, 1, last, -1) AS (hand_time_cet, change)"
    )
    timeline = (
        hands.unionByName(boundaries, allowMissingColumns=True)
        .groupBy("owner_name", "hand_time_cet")
        .agg(
            *named(
                opened="count_if(change = 1)",
                closed="count_if(change = -1)",
                hands="count_if(change IS NULL)",
                settled_hands="count(net_bb)",
                net_bb="sum(net_bb)",
            )
        )
    )
    running_counts = with_running_aggregates(
        timeline, ["owner_name"], ["hand_time_cet"], {"still_open": "opened - closed"}
    )
    return (
        add_columns(running_counts, open_tournaments="still_open + closed")
        .groupBy("owner_name", "open_tournaments")
        .agg(
            *named(
                hands="sum(hands)",
                settled_hands="sum(settled_hands)",
                bb_per_100="100 * try_divide(sum(net_bb), sum(settled_hands))",
            )
        )
    )


def timezone_history(dim_hand: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each owner's time zone offset and abbreviation."""
    order_cols = ["hand_time_cet", *HAND_KEY]
    hands = dim_hand.filter("hand_time_local IS NOT NULL").selectExpr(
        *OWNER_HAND_KEY,
        "hand_time_cet",
        f"{struct(f'{OFFSET_MINUTES} AS offset_minutes', 'hand_timezone')} AS clock",
    )
    hands_with_previous = with_running_aggregates(
        hands,
        ["owner_name"],
        order_cols,
        maxima={"previous": struct(*order_cols, "clock")},
        frame=PRECEDING_ROWS_FRAME,
    )
    changes = add_columns(
        hands_with_previous, change="if(clock <=> previous.clock, 0, 1)"
    ).drop("previous")
    periods = (
        with_running_aggregates(
            changes, ["owner_name"], order_cols, sums={"period_no": "change"}
        )
        .groupBy("owner_name", "period_no", "clock")
        .agg(*named(valid_from="min(hand_time_cet)", hands="count(*)"))
    )
    periods = materialize(periods)
    period_ends = periods.selectExpr(
        "owner_name", "period_no - 1 AS period_no", "valid_from AS valid_to"
    )
    return periods.join(period_ends, ["owner_name", "period_no"], "left").select(
        "owner_name", "period_no", "clock.*", "valid_from", "valid_to", "hands"
    )

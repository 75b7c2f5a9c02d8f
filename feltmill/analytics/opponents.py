"""Opponent analytics: distinct counts, head-to-head records and point-in-time statistics."""

from pyspark.sql import DataFrame

from feltmill.functions.clock import format_month, intervals_since_epoch
from feltmill.functions.play import PFR, VPIP, reached_showdown
from feltmill.functions.sql import (
    PRECEDING_RANGE_FRAME,
    aliased,
    add_columns,
    named,
    struct,
)
from feltmill.model.hands import HAND
from feltmill.model.net import compute_player_results
from feltmill.model.rows import usable_rows
from feltmill.operators.firsts import first_per_key
from feltmill.operators.running import with_running_aggregates
from feltmill.schema import FILE_ORDER, OWNER_HAND_KEY

PAIR_KEY = ("player_a", "player_b")

# Log2 of the maximum number of HyperLogLog registers; keeps the standard error under 1%.
SKETCH_PRECISION = 14


def distinct_opponents(rows: DataFrame) -> DataFrame:
    """Estimate each owner's distinct opponent count, per month and overall (``all``).

    Builds one HyperLogLog sketch per owner and month, then merges the sketches for the total.
    """
    monthly_sketches = (
        add_columns(
            rows.filter("player <> owner_name"), month=format_month("hand_time_cet")
        )
        .groupBy("owner_name", "month")
        .agg(*named(sketch=f"hll_sketch_agg(xxhash64(player), {SKETCH_PRECISION})"))
    )
    return (
        add_columns(monthly_sketches, play_month="explode(array(month, 'all'))")
        .groupBy("owner_name", "play_month")
        .agg(*named(opponents="hll_sketch_estimate(hll_union_agg(sketch))"))
    )


def player_pairs_per_hand(results: DataFrame, **extra_fields: str) -> DataFrame:
    """Expand :func:`~feltmill.model.net.compute_player_results` to one row per hand and player pair.

    A table has at most ten seats, so the fan-out is small. ``player_a`` sorts first; the structs
    ``a`` and ``b`` hold each player's ``extra_fields``. Losses are allocated to the hand's net winners
    in proportion to their gains: ``a_won_bb`` is what b paid a, ``b_won_bb`` the reverse.
    """
    seat_struct = struct(
        "player",
        gain="greatest(net_bb, 0D)",
        loss="greatest(-net_bb, 0D)",
        **extra_fields,
    )
    hands = results.groupBy(*HAND).agg(
        *named(
            seats=f"sort_array(collect_list({seat_struct}))",
            gains="sum(greatest(net_bb, 0D))",
        )
    )
    pairs = hands.selectExpr("*", "posexplode(seats) AS (place, a)").selectExpr(
        *HAND, "gains", "a", "explode(slice(seats, place + 2, size(seats))) AS b"
    )
    return add_columns(
        pairs,
        player_a="a.player",
        player_b="b.player",
        a_won_bb="if(gains > 0, b.loss * a.gain / gains, 0D)",
        b_won_bb="if(gains > 0, a.loss * b.gain / gains, 0D)",
    )


def head_to_head(rows: DataFrame) -> DataFrame:
    """Return shared hand, tournament and showdown counts per player pair, and the big blinds each won."""
    return (
        player_pairs_per_hand(compute_player_results(rows), showdown=reached_showdown())
        .groupBy(*PAIR_KEY)
        .agg(
            *named(
                hands="count(*)",
                tournaments="count(DISTINCT tourn_id)",
                showdowns="count_if(a.showdown AND b.showdown)",
                a_won_bb="sum(a_won_bb)",
                b_won_bb="sum(b_won_bb)",
            )
        )
    )


def stats_before_hand(rows: DataFrame) -> DataFrame:
    """Return point-in-time statistics for each opponent in each hand, using only the owner's earlier hands."""
    key_columns = [*OWNER_HAND_KEY, "player"]
    opponent_hands = usable_rows(rows.filter("player <> owner_name")).selectExpr(
        *key_columns,
        *FILE_ORDER,
        "hand_time_cet",
        *aliased(instant=intervals_since_epoch("hand_time_cet"), vpip=VPIP, pfr=PFR),
    )
    running_stats = with_running_aggregates(
        first_per_key(opponent_hands, key_columns, FILE_ORDER).drop(*FILE_ORDER),
        ["owner_name", "player"],
        ["instant"],
        sums={"seen": "1", "entered": "if(vpip, 1, 0)", "raised": "if(pfr, 1, 0)"},
        maxima={"last_met_at": "hand_time_cet"},
        frame=PRECEDING_RANGE_FRAME,
    )
    return running_stats.selectExpr(
        *key_columns,
        "coalesce(seen, 0) AS hands_before",
        "entered / seen AS vpip_before",
        "raised / seen AS pfr_before",
        "last_met_at",
    )

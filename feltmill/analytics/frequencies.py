"""Player frequency statistics: VPIP, PFR, three-bet, continuation bet and showdown rates."""

from pyspark.sql import DataFrame

from feltmill.functions.play import (
    AGGRESSIVE,
    POSTFLOP_ACTIONS,
    RESPONSES,
    SAW_FLOP,
    WAGERS,
    count_verbs,
    is_one_of,
    reached_showdown,
    won,
)
from feltmill.functions.sql import (
    PRECEDING_ROWS_FRAME,
    add_columns,
    literal,
    named,
    over,
    struct,
)
from feltmill.model.events import PLAY_ORDER, build_ordered_events
from feltmill.model.hands import HAND
from feltmill.model.net import build_settled_events
from feltmill.model.rows import kept_rows

IS_PREFLOP_RAISE = "street = 'preflop' AND verb = 'raises'"

SIX_MAX_GAME = "Hold'em No Limit"
SIX_MAX_MIN_HANDS = 10
RATE_BANDS = 10


def with_action_flags(events: DataFrame) -> DataFrame:
    """Add flags to each ordered event based on the preceding actions in its hand.

    ``three_bet_chance``: a response to a single preflop raise by another player. ``cbet_chance``: the
    last preflop raiser's first flop action, a check or bet with no bet before it. ``after_cbet``:
    another player's flop action after a continuation bet. ``faces_cbet``: a response to that bet
    with no raise in between.
    """
    # Ordering by action_order instead would make Spark re-sort each partition and buffer both copies.
    preceding_window = over(HAND, PLAY_ORDER, PRECEDING_ROWS_FRAME)
    is_flop = "street = 'flop'"
    aggressor = struct("player", opens="verb = 'bets' AND action_index = 1")
    flop_aggressor = (
        f"if({is_flop} AND {is_one_of('verb', AGGRESSIVE)}, {aggressor}, NULL)"
    )
    events_with_context = add_columns(
        events,
        preflop_raises=f"count_if({IS_PREFLOP_RAISE}) {preceding_window}",
        raiser=f"last(if({IS_PREFLOP_RAISE}, player, NULL), true) {preceding_window}",
        first_attack=f"first({flop_aggressor}, true) {preceding_window}",
        flop_raises=f"count_if({is_flop} AND verb = 'raises') {preceding_window}",
    )
    is_response = is_one_of("verb", RESPONSES)
    is_after_cbet = f"{is_flop} AND first_attack.opens AND first_attack.player = raiser AND player <> raiser"
    return add_columns(
        events_with_context,
        three_bet_chance=(
            f"street = 'preflop' AND {is_response} AND preflop_raises = 1 AND player <> raiser"
        ),
        cbet_chance=f"""{is_flop} AND player = raiser AND action_index = 1
            AND verb IN ('checks', 'bets') AND first_attack IS NULL""",
        after_cbet=is_after_cbet,
        faces_cbet=f"{is_after_cbet} AND {is_response} AND flop_raises = 0",
    )


def player_frequencies(events: DataFrame, *sum_cols: str) -> DataFrame:
    """Aggregate ordered events into per-player counts and the standard frequency rates.

    ``aggression`` is the share of bets and raises among postflop checks, calls, bets and raises.
    ``sum_cols`` names additional columns to sum, each with one value per hand and player.
    """

    def flag_any(condition: str) -> str:
        return f"least(count_if({condition}), 1)"

    def flag_first_cbet_response(condition: str) -> str:
        return f"coalesce(min_by(if({condition}, 1, 0), if(after_cbet, action_order, NULL)), 0)"

    is_postflop = "street <> 'preflop'"
    hand_aggs = {
        "vpip_hands": flag_any(f"street = 'preflop' AND {is_one_of('verb', WAGERS)}"),
        "pfr_hands": flag_any(IS_PREFLOP_RAISE),
        "three_bet_chances": flag_any("three_bet_chance"),
        "three_bets": flag_any("three_bet_chance AND verb = 'raises'"),
        "cbet_chances": flag_any("cbet_chance"),
        "cbets": flag_any("cbet_chance AND verb = 'bets'"),
        "cbets_faced": flag_first_cbet_response("faces_cbet"),
        "cbets_folded": flag_first_cbet_response("faces_cbet AND verb = 'folds'"),
        "attacks": f"count_if({is_postflop} AND {is_one_of('verb', AGGRESSIVE)})",
        "passes": f"count_if({is_postflop} AND verb IN ('calls', 'checks'))",
        **{name: f"max({name})" for name in sum_cols},
    }
    hand_stats = (
        with_action_flags(events).groupBy(*HAND, "player").agg(*named(**hand_aggs))
    )
    player_stats = hand_stats.groupBy("player").agg(
        *named(hands="count(*)", **{name: f"sum({name})" for name in hand_aggs})
    )
    return add_columns(
        player_stats,
        vpip_rate="vpip_hands / hands",
        pfr_rate="pfr_hands / hands",
        three_bet_rate="try_divide(three_bets, three_bet_chances)",
        cbet_rate="try_divide(cbets, cbet_chances)",
        aggression="coalesce(try_divide(attacks, attacks + passes), 0D)",
    )


def preflop_stats(rows: DataFrame) -> DataFrame:
    """Compute each player's VPIP (voluntarily put in pot), preflop raise and three-bet rates."""
    return player_frequencies(build_ordered_events(rows)).select(
        *(
            "player",
            "hands",
            "vpip_hands",
            "pfr_hands",
            "three_bet_chances",
            "three_bets",
        ),
        *("vpip_rate", "pfr_rate", "three_bet_rate"),
    )


def continuation_bet_stats(rows: DataFrame) -> DataFrame:
    """Compute how often each player makes a continuation bet on the flop and how often they fold to one."""
    player_stats = player_frequencies(build_ordered_events(rows))
    return player_stats.filter("cbet_chances + cbets_faced > 0").selectExpr(
        "player",
        "cbet_chances AS chances",
        "cbets",
        "cbets_faced AS faced",
        "cbets_folded AS folded",
        "cbet_rate",
        "try_divide(cbets_folded, cbets_faced) AS fold_rate",
    )


def showdown_stats(rows: DataFrame) -> DataFrame:
    """Compute showdown rate, showdown win rate and aggression factor for each player who saw a flop."""
    player_stats = (
        kept_rows(rows)
        .filter(SAW_FLOP)
        .groupBy("player")
        .agg(
            *named(
                flops_seen="count(*)",
                pots_won=f"count_if({won()})",
                showdowns=f"count_if({reached_showdown()})",
                showdowns_won=f"count_if({won()} AND {reached_showdown()})",
                aggressive_actions=f"sum({count_verbs(POSTFLOP_ACTIONS, AGGRESSIVE)})",
                call_actions=f"sum({count_verbs(POSTFLOP_ACTIONS, ['calls'])})",
            )
        )
    )
    return add_columns(
        player_stats,
        showdown_rate="showdowns / flops_seen",
        showdown_win_rate="try_divide(showdowns_won, showdowns)",
        aggression_factor="try_divide(aggressive_actions, call_actions)",
    )


def six_max_winrates(rows: DataFrame) -> DataFrame:
    """Compute six-max no-limit win rates by VPIP, PFR and c-bet rate, in bands of 10 percentage points."""
    is_six_max = (
        f"hand_table_size = 6 AND contains(hand_modality, {literal(SIX_MAX_GAME)})"
    )
    player_stats = player_frequencies(build_settled_events(rows, is_six_max), "net_bb")
    rate_structs = ", ".join(
        struct(measure=f"'{measure}'", times=numerator, chances=denominator)
        for measure, numerator, denominator in [
            ("vpip", "vpip_hands", "hands"),
            ("pfr", "pfr_hands", "hands"),
            ("cbet", "cbets", "cbet_chances"),
        ]
    )
    unpivoted = (
        player_stats.filter(f"hands >= {SIX_MAX_MIN_HANDS}")
        .selectExpr("hands", "net_bb", f"inline(array({rate_structs}))")
        .filter("chances > 0")
    )
    band = f"CAST(least({RATE_BANDS} * times div chances, {RATE_BANDS - 1}) AS int)"
    return (
        add_columns(unpivoted, band=band)
        .groupBy("measure", "band")
        .agg(
            *named(
                players="count(*)",
                hands="sum(hands)",
                bb_per_100="100 * sum(net_bb) / sum(hands)",
            )
        )
    )

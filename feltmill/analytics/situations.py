"""Results by situation: positions, three-bets, steals, continuation bets and bluffs."""

from pyspark.sql import DataFrame

from feltmill.analytics.frequencies import IS_PREFLOP_RAISE, with_action_flags
from feltmill.functions.cards import (
    RANKS,
    is_card,
    rank_value,
    disjoint_union,
    with_scores,
)
from feltmill.functions.play import (
    PFR,
    RESPONSES,
    VPIP,
    WAGERS,
    is_one_of,
    position_name,
    stack_band,
)
from feltmill.functions.sql import add_columns, named, over
from feltmill.model.dimensions import dim_hand
from feltmill.model.events import (
    PRECEDING_EVENTS_WINDOW,
    SEAT_NUMBERS,
    HAND_WINDOW,
    build_ordered_events,
)
from feltmill.model.fact import build_events_with_cards
from feltmill.model.hands import HAND
from feltmill.model.net import (
    BB_PER_100,
    compute_player_results,
    build_settled_events,
    with_net_results,
)
from feltmill.schema import OWNER_HAND_KEY, WON_UNCONTESTED

_WON_UNCONTESTED = f"hand_result = '{WON_UNCONTESTED}'"
_WAGER_ORDER = f"if({is_one_of('verb', WAGERS)}, action_order, NULL)"


def with_players_left(events: DataFrame) -> DataFrame:
    """Add ``players_left``: the number of players in the hand who had not folded before the event."""
    first_fold = (
        f"min(if(verb = 'folds', action_order, NULL)) {over([*HAND, 'player_no'])}"
    )
    return add_columns(
        add_columns(events, folded_at=first_fold),
        players_left=f"seated - count_if(action_order = folded_at) {PRECEDING_EVENTS_WINDOW}",
    ).drop("folded_at")


def position_results(rows: DataFrame) -> DataFrame:
    """Return each owner's VPIP, PFR and win rate by position.

    Logs label only the button and the blinds. Other positions are derived by counting occupied
    seats back from the button: ``cutoff``, ``hijack``, and ``early`` for all the rest.
    """
    button_distance_order = [f"pmod(button_seat - seat, {SEAT_NUMBERS})"]
    seats = add_columns(
        compute_player_results(rows).filter("settled"),
        has_button=f"max(seat_position = 'button') {over(HAND)}",
        steps=f"dense_rank() {over(HAND, button_distance_order)} - 1",
    )
    fallback = "CASE steps WHEN 1 THEN 'cutoff' WHEN 2 THEN 'hijack' ELSE 'early' END"
    owner_hands = add_columns(
        seats.filter("player = owner_name"),
        position=f"coalesce(seat_position, if(has_button, {fallback}, 'unknown'))",
    )
    return owner_hands.groupBy("owner_name", "position").agg(
        *named(
            hands="count(*)",
            vpip_rate=f"count_if({VPIP}) / count(*)",
            pfr_rate=f"count_if({PFR}) / count(*)",
            bb_per_100=BB_PER_100,
        )
    )


def three_bet_profit(rows: DataFrame) -> DataFrame:
    """Return three-bet outcomes by both players' positions and the three-bettor's stack size."""
    action_window = over(HAND, ["action_order"])
    raises = add_columns(
        build_settled_events(rows).filter(IS_PREFLOP_RAISE),
        raise_no=f"row_number() {action_window}",
        raises=f"count(*) {HAND_WINDOW}",
        opener=f"lag(player) {action_window}",
        opener_position=position_name(f"lag(seat_position) {action_window}"),
        raiser_position=position_name("seat_position"),
        stack_band=stack_band("stack_bb"),
    )
    three_bets = raises.filter("raise_no = 2 AND player <> opener")
    return three_bets.groupBy("raiser_position", "opener_position", "stack_band").agg(
        *named(
            three_bets="count(*)",
            won_preflop=f"count_if({_WON_UNCONTESTED} AND size(hand_flop) = 0)",
            reraised="count_if(raises > 2)",
            mean_net_bb="avg(net_bb)",
        )
    )


def blind_steals(rows: DataFrame) -> DataFrame:
    """Return the frequency and profit of button raises into an unopened pot, by level and ante."""
    events = add_columns(
        build_settled_events(rows, "seated >= 3"),
        earlier_wager=f"max({_WAGER_ORDER}) {PRECEDING_EVENTS_WINDOW}",
        last_wager=f"max({_WAGER_ORDER}) {HAND_WINDOW}",
    )
    steal_opportunities = events.filter(
        f"""seat_position = 'button' AND street = 'preflop' AND action_index = 1
        AND {is_one_of("verb", RESPONSES)} AND earlier_wager IS NULL"""
    ).selectExpr(
        *OWNER_HAND_KEY,
        "net_bb",
        "verb = 'raises' AS attempt",
        f"action_order = last_wager AND {_WON_UNCONTESTED} AS unanswered",
    )
    stakes = dim_hand(rows).selectExpr(
        *OWNER_HAND_KEY,
        "coalesce(level_number, -1) AS level_number",
        "ante IS NOT NULL AS has_ante",
    )
    return (
        steal_opportunities.join(stakes, list(OWNER_HAND_KEY))
        .groupBy("level_number", "has_ante")
        .agg(
            *named(
                chances="count(*)",
                attempts="count_if(attempt)",
                successes="count_if(attempt AND unanswered)",
                mean_net_bb="avg(if(attempt, net_bb, NULL))",
            )
        )
    )


def flop_textures(rows: DataFrame) -> DataFrame:
    """Count continuation bets and their immediate wins by the flop's high card, suit count and pairing."""
    cards = [f"get(hand_flop, {i})" for i in range(3)]
    is_valid_flop = " AND ".join(
        [
            "size(hand_flop) = 3",
            "size(array_distinct(hand_flop)) = 3",
            *map(is_card, cards),
        ]
    )
    is_cbet = "cbet_chance AND verb = 'bets'"
    winning_cbet_order = (
        f"max(if({is_cbet} AND {_WON_UNCONTESTED}, action_order, NULL))"
    )
    hands = (
        with_action_flags(build_ordered_events(rows, is_valid_flop))
        .groupBy(*HAND, "hand_flop")
        .agg(
            *named(
                chance="max(cbet_chance)",
                cbet=f"max({is_cbet})",
                takedown=f"{winning_cbet_order} = max({_WAGER_ORDER})",
            )
        )
    )

    def count_distinct_chars(position: int) -> str:
        char_exprs = ", ".join(f"substring({card}, {position}, 1)" for card in cards)
        return f"size(array_distinct(array({char_exprs})))"

    textures = add_columns(
        hands,
        high_rank=f"substring('{RANKS}', greatest({', '.join(map(rank_value, cards))}), 1)",
        suits=count_distinct_chars(2),
        paired=f"{count_distinct_chars(1)} < 3",
    )
    return textures.groupBy("high_rank", "suits", "paired").agg(
        *named(
            flops="count(*)",
            chances="count_if(chance)",
            cbets="count_if(cbet)",
            takedowns="count_if(takedown)",
        )
    )


def bluff_outcomes(rows: DataFrame) -> DataFrame:
    """Aggregate the outcomes of the owners' postflop bets when their cards did not improve on the board."""
    bets = with_players_left(with_net_results(build_events_with_cards(rows))).filter(
        "settled AND street <> 'preflop' AND verb = 'bets' AND player = owner_name"
    )
    scored_bets = with_scores(
        add_columns(bets, pot_before="total_pot - added_value"),
        owner_score=disjoint_union("owner_mask", "board_mask"),
        board_score="board_mask",
    )
    bluffs = add_columns(
        scored_bets.filter("owner_score = board_score AND pot_before > 0"),
        size_band="""CASE
            WHEN added_value < pot_before / 2 THEN 'small'
            WHEN added_value < pot_before THEN 'medium'
            ELSE 'large'
        END""",
        multiway="players_left > 2",
    )
    return bluffs.groupBy("street", "size_band", "multiway").agg(
        *named(
            bluffs="count(*)",
            won_uncontested=f"count_if({_WON_UNCONTESTED})",
            mean_net_bb="avg(net_bb)",
        )
    )

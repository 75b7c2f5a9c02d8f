"""All-in equity: each player's chance of winning at the time of the all-in, to separate luck from skill."""

from pyspark.sql import DataFrame

from feltmill.functions.cards import FULL_BOARD, HOLE_SIZE, with_masks
from feltmill.functions.play import reached_showdown
from feltmill.functions.showdown import (
    MATCHUP_KEY,
    compute_equities,
    with_canonical_suits,
)
from feltmill.functions.sql import (
    FULL_PARTITION_FRAME,
    add_columns,
    named,
    over,
    struct,
)
from feltmill.model.events import ONCE_PER_PLAYER
from feltmill.model.hands import HAND
from feltmill.model.net import build_settled_events
from feltmill.operators.joins import lookup_join
from feltmill.schema import ALL_IN_COLUMNS, HAND_KEY
from feltmill.sources.scratch import materialize_with_count

# A matchup is only a few bytes but takes up to a millisecond to evaluate, so size partitions by row count.
MATCHUPS_PER_TASK = 20_000


def all_in_equity(rows: DataFrame) -> DataFrame:
    """Return each player's equity, pot share won and pot size for heads-up all-ins before the river.

    Suit-isomorphic matchups are deduplicated and evaluated once. Preflop matchups are the expensive ones,
    but there are fewer than 100,000 regardless of input size. Their equity is an estimate, accurate to
    within 0.02 at 95% confidence.
    """
    showdowns, row_count = materialize_with_count(
        with_canonical_suits(_all_in_showdowns(rows))
    )
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        row_count // MATCHUPS_PER_TASK,
    )
    matchups = (
        showdowns.select(*MATCHUP_KEY)
        .distinct()
        .repartition(num_partitions, *MATCHUP_KEY)
    )

    total_winnings = "rivals[0].takings + rivals[1].takings"
    player_structs = ", ".join(
        struct(
            f"rivals[{index}].player AS player",
            "street",
            equity=equity_expr,
            won_share=f"try_divide(rivals[{index}].takings, {total_winnings})",
            pot_bb=f"({total_winnings}) / big_blind",
        )
        for index, equity_expr in enumerate(["equity", "1 - equity"])
    )
    return lookup_join(showdowns, compute_equities(matchups), MATCHUP_KEY).selectExpr(
        *HAND_KEY, f"inline(array({player_structs}))"
    )


def all_in_luck(equities: DataFrame) -> DataFrame:
    """Aggregate :func:`all_in_equity` per player into expected and actual big blinds won and their difference.

    Preflop equities are estimates, so ``expected_bb`` and ``luck_bb`` are too.
    """
    totals = equities.groupBy("player").agg(
        *named(
            all_ins="count(*)",
            expected_bb="sum(equity * pot_bb)",
            won_bb="sum(coalesce(won_share, 0) * pot_bb)",
        )
    )
    return add_columns(totals, luck_bb="won_bb - expected_bb")


def _all_in_showdowns(rows: DataFrame) -> DataFrame:
    """Return settled heads-up all-in showdowns, with the board as of the last wager."""
    is_all_in = " OR ".join(ALL_IN_COLUMNS)
    player_struct = struct(
        "player", "revealed_cards", all_in=is_all_in, takings="coalesce(balance, 0D)"
    )
    is_showdown_player = f"{ONCE_PER_PLAYER} AND {reached_showdown()}"
    # Few hands qualify and the input rows identify them, so filter first to avoid replaying the rest.
    hand_window = over(HAND, ["player"], FULL_PARTITION_FRAME)
    is_heads_up_all_in = f"""size(hand_river) = {FULL_BOARD}
        AND count_if({reached_showdown()}) {hand_window} = 2
        AND count_if({reached_showdown()} AND ({is_all_in})) {hand_window} > 0"""
    hands = (
        build_settled_events(rows, is_heads_up_all_in)
        .groupBy(*HAND, "hand_river", "big_blind")
        .agg(
            *named(
                rivals=f"sort_array(collect_list(if({is_showdown_player}, {player_struct}, NULL)))",
                street="max_by(street, if(added_value > 0, action_order, NULL))",
            )
        )
        .filter("street <> 'river'")
    )
    board_size = "CASE street WHEN 'preflop' THEN 0 WHEN 'flop' THEN 3 ELSE 4 END"
    hands_with_masks = with_masks(
        hands,
        holes={
            name: f"get(rivals, {index}).revealed_cards"
            for index, name in enumerate(MATCHUP_KEY[:2])
        },
        boards={
            "board_mask": f"slice(hand_river, 1, {board_size})",
            "river_mask": "hand_river",
        },
    )
    has_valid_cards = f"bit_count(first_mask | second_mask | river_mask) = {2 * HOLE_SIZE + FULL_BOARD}"
    return hands_with_masks.filter(has_valid_cards).select(
        *HAND_KEY, "street", "rivals", "big_blind", *MATCHUP_KEY
    )

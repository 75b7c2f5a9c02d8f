"""The fact table: one row per post or action, with amounts, visible cards and the hand's outcome."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feltmill.functions.cards import (
    FULL_BOARD,
    hand_category_name,
    disjoint_union,
    with_masks,
    with_scores,
)
from feltmill.functions.sql import add_columns, struct
from feltmill.model.events import IS_EVENT, explode_events, with_play_order
from feltmill.model.hands import HAND, partition_by_hand
from feltmill.model.replay import with_amounts
from feltmill.model.rows import kept_rows
from feltmill.schema import (
    ACTION_COLUMNS,
    BOARD_SIZES,
    FILE_ORDER,
    HAND_KEY,
    PLAYER_HAND_KEY,
    STREETS,
)

BOARD_CARDS = tuple(f"board_c{index + 1}" for index in range(FULL_BOARD))

# Columns of the converted rows required to build the fact table.
FACT_SOURCES = (
    *FILE_ORDER,
    *PLAYER_HAND_KEY,
    *("modality", "table_size", "blinds", "owner_name", "owner_cards"),
    *("seat", "seat_position", "posted_ante", "posted_blind", "start_stack"),
    *ACTION_COLUMNS,
    *BOARD_SIZES,
    *(
        "revealed_cards",
        "card_combination",
        "hand_result",
        "balance",
        "uncalled_returned",
        "total_pot_log",
    ),
)

# Row- and street-level columns that the fact table needs but the replay does not read.
_PASSTHROUGH_COLUMNS = (
    *(
        "owner_name",
        "street",
        "player",
        "seat",
        "seat_position",
        "posted_ante",
        "posted_blind",
    ),
    *(
        "board",
        "board_mask",
        "owner_cards",
        "owner_mask",
        "revealed_cards",
        "revealed_mask",
    ),
    *("card_combination", "hand_result", "balance"),
)


def with_card_masks(rows: DataFrame) -> DataFrame:
    """Add ``owner_mask``, ``revealed_mask`` and a ``<street>_mask`` for each of the three boards."""
    return with_masks(
        rows,
        holes={"owner_mask": "owner_cards", "revealed_mask": "revealed_cards"},
        boards={f"{street}_mask": f"board_{street}" for street in STREETS[1:]},
    )


def build_events_with_cards(
    rows: DataFrame,
    hand_key: Sequence[str] = HAND,
    in_place: bool = False,
    along: Sequence[str] = (),
) -> DataFrame:
    """Build replayed events with both hole-card masks and the visible ``board`` and ``board_mask``."""

    def build_street_cases(column_template: str) -> str:
        return " ".join(
            f"WHEN {street_no} THEN {column_template.format(street)}"
            for street_no, street in enumerate(STREETS[1:], start=1)
        )

    # Compute card masks once per player, and carry only the visible board through the sorts.
    events = add_columns(
        explode_events(
            with_card_masks(partition_by_hand(rows, hand_key, in_place=in_place))
        ),
        board=f"CASE street_no {build_street_cases('board_{}')} END",
        board_mask=f"CASE street_no {build_street_cases('{}_mask')} ELSE 0L END",
    )
    return with_amounts(with_play_order(events), hand_key, along)


def fact_player_action(
    rows: DataFrame,
    per_owner: bool = False,
    carried: Sequence[str] = (),
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table from the deduplicated rows, with one row per event.

    Hole cards and the outcome are denormalized onto each of a player's events, so behavior can be
    analyzed without a join. The board includes only the cards visible at the time. With ``per_owner``,
    each owner's archive is modeled separately, so a hand logged by two owners appears for both. Input
    columns listed in ``carried`` are appended after the fact columns.

    If the input is already split into small partitions by extra columns that are constant within a hand,
    list them in ``partitioned_by`` to avoid another shuffle. Those columns come last in the output.
    """
    hand_key = [*HAND, *(["owner_name"] if per_owner else []), *partitioned_by]
    passthrough_columns = [
        *_PASSTHROUGH_COLUMNS,
        *(name for name in carried if name not in FACT_SOURCES),
    ]
    non_key_columns = [name for name in passthrough_columns if name not in hand_key]
    events = build_events_with_cards(
        rows, hand_key, in_place=bool(partitioned_by), along=non_key_columns
    )
    return _with_holding_scores(events.filter(IS_EVENT)).selectExpr(
        "owner_name",
        *HAND_KEY,
        "street",
        "player",
        "seat",
        "seat_position",
        "stack_after",
        "posted_ante",
        "posted_blind",
        "verb",
        "action_index",
        "action_order",
        "added_value",
        "total_value",
        "total_pot",
        *(f"get(board, {index}) AS {name}" for index, name in enumerate(BOARD_CARDS)),
        *_holding_columns("owner"),
        *_holding_columns("revealed"),
        "card_combination AS revealed_label",
        "hand_result",
        "balance",
        *carried,
        *partitioned_by,
    )


def compute_street_combinations(rows: DataFrame) -> DataFrame:
    """Evaluate each deduplicated row's owner and revealed hole cards on every street its hand reached."""
    street_structs = [struct(street="'preflop'", board_mask="0L", reached="true")] + [
        struct(
            street=f"'{name}'",
            board_mask=f"{name}_mask",
            reached=f"size(board_{name}) > 0",
        )
        for name in STREETS[1:]
    ]
    boards = with_card_masks(kept_rows(rows)).selectExpr(
        *PLAYER_HAND_KEY,
        "owner_mask",
        "revealed_mask",
        f"inline(array({', '.join(street_structs)}))",
    )
    return _with_holding_scores(boards.filter("reached")).selectExpr(
        *PLAYER_HAND_KEY,
        "street",
        "owner_score",
        f"{hand_category_name('owner_score')} AS owner_combination",
        "revealed_score",
        f"{hand_category_name('revealed_score')} AS revealed_combination",
    )


def _with_holding_scores(rows: DataFrame) -> DataFrame:
    return with_scores(
        rows,
        owner_score=disjoint_union("owner_mask", "board_mask"),
        revealed_score=disjoint_union("revealed_mask", "board_mask"),
    )


def _holding_columns(prefix: str) -> list[str]:
    return [
        f"get({prefix}_cards, 0) AS {prefix}_c1",
        f"get({prefix}_cards, 1) AS {prefix}_c2",
        f"{hand_category_name(f'{prefix}_score')} AS {prefix}_combination",
        f"{prefix}_score",
    ]

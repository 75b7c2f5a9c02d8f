"""Extract each hand's events (player posts and actions) and reconstruct their order.

Converted rows preserve the order of each player's own actions, but not the order across
players. Because play moves clockwise, that order can be derived from seats and positions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feltmill.functions.numbers import to_amount
from feltmill.functions.sql import (
    FULL_PARTITION_FRAME,
    PRECEDING_ROWS_FRAME,
    add_columns,
    literals,
    over,
)
from feltmill.model.hands import HAND, partition_by_hand
from feltmill.schema import ACTION_COLUMNS, STREETS

# Forced bets, in posting order.
POSTS = POSTS_ANTE, POSTS_SMALL_BLIND, POSTS_BIG_BLIND = (
    "posts ante",
    "posts small blind",
    "posts big blind",
)

# Seat numbers are single digits, so modulo 10 preserves clockwise order at any table size.
SEAT_NUMBERS = 10

# Players with no posts or actions get a placeholder row with a null verb, so hands can be aggregated
# without a join. These predicates select actual events and one row per player, respectively.
IS_EVENT = "verb IS NOT NULL"
ONCE_PER_PLAYER = "coalesce(move_no, 0) = 0"

# Sort keys for action_order. Windows ordered by the same keys reuse its sort.
PLAY_ORDER = ("street_no", "action_index", "post_no", "turn", "player_no")

PRECEDING_EVENTS_WINDOW = over(HAND, ["action_order"], PRECEDING_ROWS_FRAME)
HAND_WINDOW = over(HAND, ["action_order"], FULL_PARTITION_FRAME)

# Heads-up, the button posts the small blind. If the position is missing, infer the blind from the amount.
_BLIND_VERB = f"""CASE
    WHEN posted_blind IS NULL THEN NULL
    WHEN seat_position IN ('small blind', 'button') THEN '{POSTS_SMALL_BLIND}'
    WHEN seat_position = 'big blind' OR posted_blind = get(blinds, 1) THEN '{POSTS_BIG_BLIND}'
    ELSE '{POSTS_SMALL_BLIND}'
END"""
_POST_PAIRS = (
    f"array(array(if(posted_ante IS NULL, NULL, '{POSTS_ANTE}')), array({_BLIND_VERB}))"
)


def explode_events(rows: DataFrame) -> DataFrame:
    """Explode converted rows into one row per post or action, with a placeholder for players who have none.

    Adds ``street``, ``verb``, ``amount`` and ``action_index``, which is 0 for posts and otherwise
    the 1-based index of the player's action within the street.
    """
    event_arrays = {
        f"_{name}": f"filter({pairs}, pair -> get(pair, 0) <> '')"
        for name, pairs in zip(
            ("posts", *STREETS), (_POST_PAIRS, *ACTION_COLUMNS), strict=True
        )
    }
    array_columns = list(event_arrays)
    street_offsets = {
        f"_{street}_start": " + ".join(
            f"size({name})" for name in array_columns[: street_no + 1]
        )
        for street_no, street in enumerate(STREETS)
    }
    exploded = add_columns(
        add_columns(rows, **event_arrays), **street_offsets
    ).selectExpr(
        *rows.columns,
        *street_offsets,
        f"posexplode_outer(concat({', '.join(array_columns)})) AS (move_no, _pair)",
    )
    reversed_offsets = list(enumerate(street_offsets))[::-1]
    street_cases = " ".join(
        f"WHEN move_no >= {start} THEN {street_no}"
        for street_no, start in reversed_offsets
    )
    index_cases = " ".join(
        f"WHEN move_no >= {start} THEN move_no - {start} + 1"
        for _, start in reversed_offsets
    )
    events = add_columns(
        exploded,
        street_no=f"CASE WHEN move_no IS NULL THEN {len(STREETS)} {street_cases} ELSE 0 END",
        action_index=f"CASE {index_cases} ELSE 0 END",
        verb="_pair[0]",
        amount=f"""CASE
            WHEN move_no >= _preflop_start THEN {to_amount("get(_pair, 1)")}
            WHEN _pair[0] = '{POSTS_ANTE}' THEN posted_ante
            ELSE posted_blind
        END""",
    )
    street = f"get(array({literals(STREETS)}), street_no)"
    return add_columns(events.drop("_pair", *street_offsets), street=street)


def with_play_order(events: DataFrame) -> DataFrame:
    """Add the remaining :data:`PLAY_ORDER` columns to events exploded from ``partition_by_hand`` output.

    Posts sort first, by type and seat. Actions on each street follow in clockwise order, one pass
    around the table at a time. Placeholder rows sort last.
    """
    last_to_act = "if(street_no = 0, big_blind_seat, button_seat)"
    return add_columns(
        events,
        post_no=f"if(action_index = 0, array_position(array({literals(POSTS)}), verb), 0)",
        turn=f"if(action_index = 0, seat, pmod(seat - {last_to_act} - 1, {SEAT_NUMBERS}))",
    )


def action_order(hand_key: Sequence[str] = HAND) -> str:
    """Return a SQL expression for an event's 1-based position within its hand."""
    return f"row_number() {over(hand_key, PLAY_ORDER)}"


def build_ordered_events(rows: DataFrame, hand_filter: str = "true") -> DataFrame:
    """Build events from the deduplicated rows, numbered in play order, with all row and hand columns.

    ``hand_filter`` is a predicate that selects whole hands using the columns of
    :func:`~feltmill.model.hands.partition_by_hand`.
    """
    events = with_play_order(
        explode_events(partition_by_hand(rows).filter(hand_filter))
    )
    return add_columns(events, action_order=action_order())

"""Partition rows by hand and add hand-level columns.

Every downstream window and aggregation in the model includes the hand key, so Spark reuses this
partitioning. Events, which outnumber the input rows, are never shuffled.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from feltmill.functions.sql import FULL_PARTITION_FRAME, add_columns, over, struct
from feltmill.model.rows import usable_rows
from feltmill.operators.firsts import first_per_key, reduce_in_bounded_partitions
from feltmill.schema import FILE_ORDER

# Window partition key for a hand. The higher-cardinality id comes first to make sorting cheaper.
HAND = ("hand_id", "tourn_id")


def partition_by_hand(
    rows: DataFrame,
    hand_key: Sequence[str] = HAND,
    few_copies: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Deduplicate the usable rows, partition them by ``hand_key`` and add hand-level columns.

    ``player_no`` numbers the hand's players by nickname and ``seated`` counts them. Action starts
    after ``big_blind_seat`` preflop and after ``button_seat`` postflop. ``returned`` is the
    sum of uncalled bets. ``big_blind``, ``reported_pot``, ``hand_table_size``, ``hand_modality``,
    ``hand_flop`` and ``hand_river`` come from the hand's first row in file order. Catalyst prunes
    any of these columns that a query does not use.

    By default, partition size stays bounded as the archive grows, and heavily duplicated hands cause no
    skew. Set ``few_copies`` to skip that step when there are known to be few duplicates. Set ``in_place``
    to skip the shuffle when the input is already bounded, free of skew and partitioned by columns of ``hand_key``.
    """
    valid_rows = usable_rows(rows)
    deduplicate = partial(first_per_key, keys=[*hand_key, "player"], order=FILE_ORDER)
    if in_place:
        deduplicated = deduplicate(valid_rows)
    elif few_copies:
        deduplicated = deduplicate(valid_rows.repartition(*hand_key))
    else:
        deduplicated = reduce_in_bounded_partitions(
            valid_rows, hand_key, deduplicate, partitioned=True
        )

    hand_window = over(hand_key, ["player"], FULL_PARTITION_FRAME)

    def seat_expr(position: str) -> str:
        return f"min(if(seat_position = '{position}', seat, NULL)) {hand_window}"

    def first_value_expr(value: str) -> str:
        return f"min_by({value}, {struct(*FILE_ORDER)}) {hand_window}"

    return add_columns(
        deduplicated,
        player_no=f"row_number() {over(hand_key, ['player'])}",
        seated=f"count(*) {hand_window}",
        big_blind_seat=f"coalesce({seat_expr('big blind')}, 0)",
        button_seat=f"coalesce({seat_expr('button')}, {seat_expr('big blind')}, 0)",
        returned=f"coalesce(sum(uncalled_returned) {hand_window}, 0D)",
        big_blind=first_value_expr("get(blinds, 1)"),
        reported_pot=first_value_expr("total_pot_log"),
        hand_table_size=first_value_expr("table_size"),
        hand_modality=first_value_expr("modality"),
        hand_flop=first_value_expr("board_flop"),
        hand_river=first_value_expr("board_river"),
    )

"""Build the converted table: one typed row per seated player per hand in each valid file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feltmill.functions.sql import add_columns
from feltmill.operators.joins import anti_join_ids
from feltmill.parsing.hands import get_hand_columns
from feltmill.parsing.players import PLAYER_SOURCE_FIELDS, parse_players
from feltmill.parsing.status import (
    DELIVERY_COLUMNS,
    FILE_LEVEL_FIELDS,
    IS_COLLISION,
    IS_DONE,
    inspect_files,
    flag_name_collisions,
    with_validation_status,
)
from feltmill.schema import CONVERTED_SCHEMA

CONVERTED_FILE_COLUMNS = ("file_id", "source_row", *CONVERTED_SCHEMA)

_FILE_METADATA_COLUMNS = (*DELIVERY_COLUMNS[1:], "output_name", "first_hand_date")


def convert_logs(logs: DataFrame, lenient: bool = False) -> DataFrame:
    """Convert all valid files to :data:`CONVERTED_FILE_COLUMNS`, followed by file metadata columns.

    The conversion is stateless and needs no shuffle, so ``logs`` can also be a streaming
    DataFrame.
    """
    return parse_valid_players(logs, lenient).selectExpr(
        *CONVERTED_FILE_COLUMNS, *_FILE_METADATA_COLUMNS
    )


def parse_valid_players(logs: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse the players of :func:`parse_valid_hands`, adding a 0-based ``source_row`` within each file."""
    hand_level_fields = [
        name for name in get_hand_columns() if name not in FILE_LEVEL_FIELDS
    ]
    hands = parse_valid_hands(logs, [*hand_level_fields, *PLAYER_SOURCE_FIELDS])
    return add_columns(
        parse_players(hands, lenient), source_row="first_row + seat_line - 1"
    )


def parse_valid_hands(logs: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse the hands of valid files, taking file-level fields from each file's first hand.

    ``first_row`` is the hand's row offset: the number of seat lines in the file's earlier hands.
    """
    # Linear-time running sum: emit a zero per hand followed by its seats, then find the zeros' positions.
    seat_sequence = "flatten(transform(hands, h -> sequence(0L, h.playing)))"
    zero_positions = f"array_compact(transform({seat_sequence}, (seat, place) -> if(seat = 0, place, NULL)))"
    row_offsets = f"transform({zero_positions}, (place, earlier_hands) -> CAST(place - earlier_hands AS bigint))"
    hands = with_validation_status(logs, fields).selectExpr(
        "file_id",
        *_FILE_METADATA_COLUMNS,
        "first_hand",
        f"inline(if({IS_DONE}, arrays_zip(hands, {row_offsets}), NULL)) AS (hand, first_row)",
    )
    return hands.select("*", "hand.*", "first_hand.*").drop("hand", "first_hand")


def drop_name_collisions(logs: DataFrame) -> DataFrame:
    """Drop logs whose output name is already taken by another file in the same folder."""
    return anti_join_ids(
        logs, flag_name_collisions(inspect_files(logs)).filter(IS_COLLISION), "file_id"
    )


def with_lineage(
    rows: DataFrame, session_expr: str, converted_at_expr: str
) -> DataFrame:
    """Add the archive's ``source_file`` and ``converted_at`` columns from the given SQL expressions.

    Two owners' logs of one tournament have the same output name, so ``source_file`` also includes
    the file id, encoded to preserve numeric sort order: ``<session>-<file id>/<output name>``.
    """
    sortable_id = "lpad(hex(file_id ^ shiftleft(1L, 63)), 16, '0')"
    source_file = f"concat({session_expr}, '-', {sortable_id}, '/', output_name)"
    return add_columns(rows, source_file=source_file, converted_at=converted_at_expr)


def with_arrival_order_lineage(rows: DataFrame) -> DataFrame:
    """Apply :func:`with_lineage` to individually converted files so that they sort by arrival time."""
    return with_lineage(
        rows, "translate(CAST(arrived_at AS string), ' -:', '-')", "arrived_at"
    )

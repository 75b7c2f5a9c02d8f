"""Validate delivered files and determine each one's status, output name or failure reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feltmill.functions.clock import format_day
from feltmill.functions.sql import aliased, add_columns, explode_structs, struct
from feltmill.operators.firsts import flag_first_per_key
from feltmill.parsing.hands import find_referenced_fields, parse_hands_expr
from feltmill.parsing.split import IS_LOG, with_raw_hands
from feltmill.schema import BOARD_SIZES

# Conditions that invalidate a hand ``h``, and with it the whole file. Hands with unknown ids, a missing
# summary or incorrect amounts are still converted, and are caught later by the audits.
VALIDATION_CHECKS = {
    "table_size": "h.hand_no = 1 AND first_hand.table_size IS NULL",
    "level": "h.level_label IS NULL",
    "blinds": "h.blinds IS NULL",
    "table_id": "h.table_id IS NULL",
    "time": "h.hand_time_cet IS NULL OR (h.hand_timezone IS NOT NULL AND h.hand_time_local IS NULL)",
    "owner_cards": "h.owner_cards IS NULL",
    "board": " OR ".join(
        f"size(h.{name}) NOT IN (0, {size})" for name, size in BOARD_SIZES.items()
    ),
}

# Fields taken from a file's first hand and applied to all of its hands.
FILE_LEVEL_FIELDS = ("modality", "table_size", "buy_in", "tourn_id", "owner_name")

DELIVERY_COLUMNS = ("file_id", "folder", "file_name", "arrived_at")

IS_DONE = "status = 'done'"
IS_COLLISION = "status = 'collision'"
IS_FAULTY = "status IN ('unreadable', 'invalid', 'empty')"
HAS_FAILED = f"({IS_FAULTY} OR {IS_COLLISION})"


def with_validation_status(logs: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add each file's ``hands`` (with at least ``fields``), ``first_hand`` and validation results.

    ``status`` is ``ignored`` for a non-log file name, ``unreadable``, ``invalid`` if there are
    ``faults``, ``empty`` if there are no seat lines, or otherwise ``done``. ``first_hand_date`` and
    ``output_name`` are only meaningful when the status is ``done``.
    """
    check_exprs = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in VALIDATION_CHECKS.items()
    )
    hand_errors = f"transform(array_compact(array({check_exprs})), fault -> {struct('h.hand_no', 'h.hand_id', 'fault')})"
    validation_fields = [
        "hand_id",
        "playing",
        *find_referenced_fields(VALIDATION_CHECKS.values()),
    ]
    parsed = add_columns(
        with_raw_hands(logs),
        hands=parse_hands_expr("pieces", [*validation_fields, *fields]),
        first_hand=f"get({parse_hands_expr('slice(pieces, 1, 1)', FILE_LEVEL_FIELDS)}, 0)",
    )
    files = add_columns(
        parsed,
        faults=f"flatten(transform(hands, h -> {hand_errors}))",
        first_hand_date="CAST(get(filter(hands, h -> h.playing > 0), 0).hand_time_cet AS date)",
    )
    day = format_day("first_hand_date", "yyyyMMdd")
    return add_columns(
        files,
        status=f"""CASE
            WHEN NOT ({IS_LOG}) THEN 'ignored'
            WHEN raw_bytes IS NULL THEN 'unreadable'
            WHEN size(faults) > 0 THEN 'invalid'
            WHEN first_hand_date IS NULL THEN 'empty'
            ELSE 'done'
        END""",
        output_name=f"concat({day}, '-T', first_hand.tourn_id, '.parquet')",
    )


def inspect_files(logs: DataFrame, **extra_columns: str) -> DataFrame:
    """Return one row per delivered file, with its ``status`` and all ``faults`` as (hand_no, hand_id, fault).

    Valid files have an ``output_name``, ``owner_name`` and counts of ``hands`` and ``player_rows``. Files
    that fail validation have a ``detail`` of the form ``<error type>: <message>`` and keep their ``raw_bytes``.
    ``extra_columns`` adds named expressions over the columns of :func:`with_validation_status`.
    """
    validation_result = struct(
        "status",
        output_name=f"if({IS_DONE}, output_name, NULL)",
        owner_name=f"if({IS_DONE}, first_hand.owner_name, NULL)",
        hands=f"if({IS_DONE}, size(hands), 0L)",
        player_rows=f"if({IS_DONE}, aggregate(hands, 0L, (total, h) -> total + h.playing), 0L)",
        detail="""CASE status
            WHEN 'unreadable' THEN 'UnreadableFile: its bytes could not be read'
            WHEN 'empty' THEN 'NoHands: no hand with a seated player'
            WHEN 'invalid' THEN format_string(
                'InvalidHand: hand %d has no valid %s; faults in the file: %d',
                faults[0].hand_no, faults[0].fault, size(faults))
        END""",
        faults="faults",
        raw_bytes=f"if({IS_FAULTY}, raw_bytes, NULL)",
        **extra_columns,
    )
    return with_validation_status(logs).selectExpr(
        *DELIVERY_COLUMNS, explode_structs(f"array({validation_result})")
    )


def flag_name_collisions(inspected: DataFrame) -> DataFrame:
    """Flag output name collisions within a batch of inspected files, and drop ``raw_bytes``.

    When files in a folder share an output name, the first by file name keeps it; the others get the
    status ``collision``.
    """
    files = inspected.drop("raw_bytes")
    keyed_files = add_columns(
        files, claim="coalesce(output_name, CAST(file_id AS string))"
    )
    ranked = flag_first_per_key(
        keyed_files, ["folder", "claim"], ["file_name", "file_id"], "keeps_name"
    )
    collision_values = {
        "status": "'collision'",
        "hands": "0",
        "player_rows": "0",
        "detail": "concat('NameCollision: an earlier file converts to ', output_name)",
    }
    overrides = {
        name: f"if(keeps_name, {name}, {value})"
        for name, value in collision_values.items()
    }
    return ranked.selectExpr(
        *aliased(**{name: overrides.get(name, name) for name in files.columns})
    )

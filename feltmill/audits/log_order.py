"""Validate the reconstructed action order and replayed raise totals against the raw logs."""

from pyspark.sql import DataFrame

from feltmill.functions.sql import add_columns, named, over, struct
from feltmill.functions.text import first_number, matches
from feltmill.model.events import explode_events, with_play_order
from feltmill.model.hands import HAND, partition_by_hand
from feltmill.model.replay import with_amounts
from feltmill.parsing import grammar
from feltmill.schema import HAND_KEY, STREETS

_LOGGED_HAND_KEY = (*HAND, "file_id")


def compare_with_log(players: DataFrame) -> DataFrame:
    """Return, for each hand, the first position where the reconstructed and logged orders differ, if any.

    Also counts the ``raises <by> to <total>`` lines whose total differs from the replayed total.
    """
    line_struct = struct(
        "line_no", raise_total=first_number("line", grammar.RAISE_TOTAL)
    )
    action_lines = ", ".join(
        rf"""array_compact(transform(
            split(own_{street}, '\n'),
            (line, line_no) -> if({matches("line", grammar.ACTION)}, {line_struct}, NULL)))"""
        for street in STREETS
    )
    # Each file is modelled separately and contains a hand only once, so duplicates cannot cause skew.
    df = add_columns(players, source_file="''", action_lines=f"array({action_lines})")
    events = add_columns(
        explode_events(partition_by_hand(df, _LOGGED_HAND_KEY, few_copies=True)),
        line="get(get(action_lines, street_no), action_index - 1)",
    )
    replayed = with_amounts(with_play_order(events), _LOGGED_HAND_KEY)
    partition_keys = [*_LOGGED_HAND_KEY, "line IS NULL"]
    positions = add_columns(
        replayed,
        rebuilt_at=f"row_number() {over(partition_keys, ['action_order'])}",
        logged_at=f"row_number() {over(partition_keys, ['street_no', 'line.line_no', 'action_order'])}",
        committed="total_value - if(street_no = 0, coalesce(posted_ante, 0D), 0D)",
    )
    aggregations = {
        "actions": "count(line)",
        "first_difference": "min(if(rebuilt_at <> logged_at, rebuilt_at, NULL))",
        "raise_lines": "count(line.raise_total)",
        "raise_mismatches": "count_if(line.raise_total <> committed)",
    }
    return positions.groupBy("file_id", *HAND_KEY).agg(
        *named(**{name: f"CAST({expr} AS int)" for name, expr in aggregations.items()})
    )

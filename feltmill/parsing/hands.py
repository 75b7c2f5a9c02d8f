"""Parse hand-level fields: tournament, table, timestamps, boards and pots.

Hands are parsed while still nested in an array on their file's row. This lets a file be validated,
and its first hand's values propagated to the other hands, without a shuffle. In these expressions,
``h`` is the hand struct with the fields from all earlier parsing steps.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from feltmill.functions.clock import eastern_to_cet, parse_timestamp
from feltmill.functions.sql import literal, explode_structs, struct
from feltmill.functions.text import all_matches, all_numbers, first_match, first_number
from feltmill.parsing import grammar
from feltmill.parsing.split import with_raw_hands
from feltmill.schema import CONVERTED_SCHEMA, STREETS, UNKNOWN


def parse_hands_expr(raw_hands: str, fields: Iterable[str]) -> str:
    """Build an expression that parses ``raw_hands`` into structs of ``fields``, skipping duplicates.

    A field is one of :func:`get_hand_columns`, ``hand_no``, ``seat_lines``, or one of the text fields
    ``hand_text``, ``header``, ``summary`` and ``<street>_text``, which are empty for a missing section.
    Catalyst does not prune fields inside a lambda, so each step projects only what the next one uses.
    """

    def apply_steps(steps: list[dict[str, str]], required_fields: Iterable[str]) -> str:
        if not steps:
            return f"coalesce(filter({raw_hands}, h -> NOT h.is_repeat), array())"
        exprs = {name: steps[-1].get(name, f"h.{name}") for name in required_fields}
        return f"transform({apply_steps(steps[:-1], find_referenced_fields(exprs.values()))}, h -> {struct(**exprs)})"

    return apply_steps(_parsing_steps(), fields)


def get_hand_columns() -> list[str]:
    """Return the converted columns that are shared by all players in a hand."""
    return [
        name
        for name in CONVERTED_SCHEMA
        if name == "hand_id" or any(name in step for step in _parsing_steps())
    ]


def find_referenced_fields(expressions: Iterable[str]) -> list[str]:
    """Return the fields of the hand struct ``h`` that the expressions reference."""
    return sorted(set(re.findall(r"\bh\.(\w+)", " ".join(expressions))))


def parse_hands(logs: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Return ``file_id``, ``hand_no`` and ``fields`` as parsed from each hand, deduplicated per file."""
    return with_raw_hands(logs).selectExpr(
        "file_id", explode_structs(parse_hands_expr("pieces", ["hand_no", *fields]))
    )


def _parsing_steps() -> list[dict[str, str]]:
    sections = {"sections": f"split(h.hand_text, {literal(grammar.SECTION_BREAK)})"}
    return [
        sections,
        _section_text_exprs(),
        _shared_match_exprs(),
        _header_exprs() | _timestamp_exprs() | _board_and_pot_exprs(),
    ]


def _section_text_exprs() -> dict[str, str]:
    def extract_section(name: str) -> str:
        matching_sections = (
            f"filter(h.sections, (text, i) -> i > 0 AND startswith(text, '{name} ***'))"
        )
        return f"coalesce(get({matching_sections}, 0), '')"

    return {
        "first_line": r"substring_index(h.hand_text, '\n', 1)",
        "header": "h.sections[0]",
        "summary": extract_section(grammar.SUMMARY_SECTION),
        **{
            f"{street}_text": extract_section(name)
            for street, name in grammar.STREET_SECTIONS.items()
        },
    }


def _shared_match_exprs() -> dict[str, str]:
    return {
        "seat_lines": all_matches("h.header", grammar.SEAT_LINE, 0),
        "eastern_time": parse_timestamp(
            first_match("h.first_line", grammar.TIMESTAMPS, 3)
        ),
        "zone": first_match("h.first_line", grammar.TIMESTAMPS, 2),
        "dealt": first_match("h.preflop_text", grammar.DEALT_LINE),
        "total_pot_log": first_number("h.summary", grammar.TOTAL_POT),
        "main_pot": first_number("h.summary", grammar.MAIN_POT),
    }


def _header_exprs() -> dict[str, str]:
    def extract_or_unknown(pattern: str) -> str:
        return f"coalesce({first_match('h.first_line', pattern)}, '{UNKNOWN}')"

    return {
        "tourn_id": extract_or_unknown(grammar.TOURN_ID),
        "buy_in": extract_or_unknown(grammar.BUY_IN),
        "modality": extract_or_unknown(grammar.MODALITY),
        "level_label": first_match("h.first_line", grammar.LEVEL),
        "blinds": all_numbers(first_match("h.first_line", grammar.BLINDS), r"(\d+)"),
        "table_size": f"CAST({first_match('h.header', grammar.TABLE_SIZE)} AS bigint)",
        "table_id": first_match("h.header", grammar.TABLE_ID),
        "ante": f"array_max({all_numbers('h.header', grammar.ANTE)})",
        "playing": "CAST(size(h.seat_lines) AS bigint)",
        "owner_name": first_match("h.dealt", grammar.DEALT_OWNER),
        "owner_cards": all_matches(
            first_match("h.dealt", grammar.DEALT_CARDS), r"(\S+)"
        ),
    }


def _timestamp_exprs() -> dict[str, str]:
    local_time = parse_timestamp(first_match("h.first_line", grammar.TIMESTAMPS, 1))
    return {
        "hand_time_cet": eastern_to_cet("h.eastern_time"),
        "hand_time_local": f"if(h.zone <> '', {local_time}, NULL)",
        "hand_timezone": "if(h.zone <> '', h.zone, NULL)",
    }


def _board_and_pot_exprs() -> dict[str, str]:
    boards = {
        f"board_{street}": all_matches(
            rf"substring_index(h.{street}_text, '\n', 1)", grammar.BOARD_CARD
        )
        for street in STREETS[1:]
    }
    side_pots = all_numbers("h.summary", grammar.SIDE_POT)
    return {
        **boards,
        "rake": first_number("h.summary", grammar.RAKE),
        "pot_breakdown": f"""CASE
            WHEN h.main_pot IS NOT NULL THEN concat(array(h.main_pot), {side_pots})
            WHEN h.total_pot_log IS NOT NULL THEN array(h.total_pot_log)
            ELSE array()
        END""",
    }

"""Parse individual knockouts from raw logs, as the converted table only has per-player bounty totals."""

from pyspark.sql import DataFrame

from feltmill.functions.sql import aliased, add_columns, literal, over
from feltmill.functions.text import first_match, first_number, matches
from feltmill.model.rows import usable_rows
from feltmill.operators.firsts import first_per_key
from feltmill.parsing import grammar
from feltmill.schema import HAND_KEY

# Parsed hand fields required to build the ledger, in addition to the ids.
LEDGER_SOURCE_FIELDS = ("hand_text", "seat_lines")


def knockout_ledger(hands: DataFrame) -> DataFrame:
    """Return one row per bounty won by a seated player in the parsed hands.

    Hands that appear in several files are deduplicated, keeping the lowest file id. The hand text
    is filtered to candidate award lines first to keep that shuffle small.
    """
    candidates = add_columns(
        usable_rows(hands),
        lines=r"""CASE WHEN contains(hand_text, ' bounty ')
            THEN filter(split(hand_text, '\n'), line -> contains(line, ' wins ')) END""",
    ).selectExpr(
        *HAND_KEY,
        "file_id",
        "hand_no",
        "lines",
        "if(lines IS NULL, NULL, seat_lines) AS seat_lines",
    )
    nicknames = (
        f"transform(seat_lines, seat -> {first_match('seat', grammar.SEAT_LINE)})"
    )
    player_lines = (
        first_per_key(candidates, HAND_KEY, ["file_id", "hand_no"])
        .selectExpr(*HAND_KEY, "seat_lines", "posexplode(lines) AS (line_no, line)")
        .selectExpr("*", f"explode(array_distinct({nicknames})) AS hunter")
        .filter("startswith(line, hunter)")
    )
    awards = add_columns(
        player_lines,
        award=f"concat({literal(grammar.PLAYER_PLACEHOLDER)}, substring(line, length(hunter) + 1))",
    ).filter(matches("award", grammar.BOUNTY_CASH))
    is_regular = matches("award", grammar.REGULAR_KNOCKOUT)
    return awards.selectExpr(
        *HAND_KEY,
        *aliased(
            award_no=f"row_number() {over(HAND_KEY, ['line_no', 'hunter'])}",
            hunter="hunter",
            victim=first_match("award", grammar.VICTIM),
            kind=f"""CASE
                WHEN {is_regular} THEN 'regular'
                WHEN {matches("award", grammar.SPLIT_KNOCKOUT)} THEN 'split'
                ELSE 'progressive'
            END""",
            cash=first_number("award", grammar.BOUNTY_CASH),
            new_bounty=f"if({is_regular}, NULL, {first_number('award', grammar.NEW_BOUNTY)})",
        ),
    )

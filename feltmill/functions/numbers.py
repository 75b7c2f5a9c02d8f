"""Parse numeric values from log text: ids, amounts, blind levels and buy-ins."""

from feltmill.functions.sql import struct
from feltmill.functions.text import all_matches, first_match, matches

NUMBER_PATTERN = r"\d+(?:\.\d+)?"
CURRENCY_SIGN = "[$€£]?"

ROMAN_VALUES = {"I": 1, "V": 5, "X": 10, "L": 50, "C": 100, "D": 500, "M": 1000}

# Sum money as decimals so that totals are exact regardless of row order.
MONEY_TYPE = "decimal(26, 6)"

FREEROLL = "Freeroll"
PLAY_MONEY = "play"
_PRICED_BUY_IN_PATTERN = (
    rf"\A({CURRENCY_SIGN}){NUMBER_PATTERN}(?:\+\1{NUMBER_PATTERN})*\z"
)
_DECIMAL_PATTERN = r"\A\s*[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\s*\z"


def is_digits(text: str, max_length: int | None = None) -> str:
    """Check whether the string contains only ASCII digits, at least one and at most ``max_length``."""
    return matches(text, rf"\A[0-9]{{1,{max_length or ''}}}\z")


def to_amount(text: str) -> str:
    """Parse a decimal number as a double, returning null for anything else, including ``NaN`` and ``''``."""
    return f"if({text} <> '' AND {matches(text, _DECIMAL_PATTERN)}, CAST({text} AS double), NULL)"


def array_sum(numbers: str) -> str:
    """Sum an array's non-null elements, returning null if there are none."""
    return (
        f"aggregate({numbers}, CAST(NULL AS double),"
        " (total, item) -> coalesce(total + item, total, item))"
    )


def level_number(label: str) -> str:
    """Parse a blind level from digits or a case-insensitive Roman numeral, returning null otherwise.

    A Roman symbol is subtracted if a larger one appears anywhere to its right.
    """
    map_entries = ", ".join(
        f"'{symbol}', {value}" for symbol, value in ROMAN_VALUES.items()
    )
    symbols = all_matches(f"reverse(upper({label}))", "(.)")
    merge_expr = struct(
        total="seen.total + if(value < seen.largest, -value, value)",
        largest="greatest(seen.largest, value)",
    )
    return f"""CASE
        WHEN {is_digits(label, 9)} THEN CAST({label} AS int)
        WHEN {matches(label, r"\A[IVXLCDMivxlcdm]+\z")} THEN aggregate(
            transform({symbols}, symbol -> map({map_entries})[symbol]),
            {struct(total="0L", largest="0")},
            (seen, value) -> {merge_expr},
            seen -> if(seen.total > 0, try_cast(seen.total AS int), NULL))
    END"""


def buy_in_currency(buy_in: str) -> str:
    """Extract the currency sign from a buy-in like ``$1.10+$0.10``: ``play`` if absent, null if unparseable."""
    return f"""CASE
        WHEN {buy_in} = '{FREEROLL}' THEN '$'
        WHEN {matches(buy_in, _PRICED_BUY_IN_PATTERN)}
            THEN coalesce(nullif({first_match(buy_in, _PRICED_BUY_IN_PATTERN)}, ''), '{PLAY_MONEY}')
    END"""


def buy_in_cost(buy_in: str) -> str:
    """Sum a buy-in's components as a decimal, returning null whenever :func:`buy_in_currency` does."""
    return f"""CASE
        WHEN {buy_in} = '{FREEROLL}' THEN CAST(0 AS {MONEY_TYPE})
        WHEN {matches(buy_in, _PRICED_BUY_IN_PATTERN)} THEN aggregate(
            {all_matches(buy_in, f"({NUMBER_PATTERN})")},
            CAST(0 AS {MONEY_TYPE}),
            (total, term) -> try_cast(total + try_cast(term AS {MONEY_TYPE}) AS {MONEY_TYPE}))
    END"""

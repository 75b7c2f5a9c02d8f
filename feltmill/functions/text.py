"""Regex extraction helpers that return null instead of an empty string when nothing matches."""

from feltmill.functions.sql import literal


def all_matches(text: str, pattern: str, group: int = 1) -> str:
    """Extract ``group`` from every match, in order. Only a line feed terminates a line for ``.`` and ``$``."""
    return f"regexp_extract_all({text}, {literal('(?d)' + pattern)}, {group})"


def first_match(text: str, pattern: str, group: int = 1) -> str:
    """Extract ``group`` from the first match, or return null if nothing matches."""
    return f"get({all_matches(text, pattern, group)}, 0)"


def all_numbers(text: str, pattern: str) -> str:
    """Extract the first group of every match as a double. The pattern must capture only numbers."""
    return f"CAST({all_matches(text, pattern)} AS array<double>)"


def first_number(text: str, pattern: str) -> str:
    """Extract the first group of the first match as a double, or return null if nothing matches."""
    return f"CAST({first_match(text, pattern)} AS double)"


def matches(text: str, pattern: str) -> str:
    """Check whether the pattern occurs in the text, returning null for null input."""
    return f"({text} RLIKE {literal('(?d)' + pattern)})"

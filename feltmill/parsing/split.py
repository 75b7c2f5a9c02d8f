"""Decode log files and split them into hands."""

from pyspark.sql import DataFrame

from feltmill.functions.sql import add_columns, literal, struct
from feltmill.functions.text import first_match
from feltmill.parsing import grammar
from feltmill.schema import UNKNOWN

IS_LOG = f"startswith(file_name, '{grammar.LOG_PREFIX}') AND endswith(file_name, '{grammar.LOG_SUFFIX}')"

_WITHOUT_BOM = (
    "if(substring(raw_bytes, 1, 3) = X'EFBBBF', substring(raw_bytes, 4), raw_bytes)"
)
_DECODED = f"make_valid_utf8(CAST({_WITHOUT_BOM} AS string))"
_HAND_TEXTS = f"array_remove(split(_text, '{grammar.HAND_MARK}'), '')"


def with_raw_hands(logs: DataFrame) -> DataFrame:
    """Add ``pieces``, an array of raw hands in file order; null for non-log or unreadable files.

    Each element has ``hand_no`` (1-based), ``hand_id``, ``hand_text`` and ``is_repeat``, which flags a
    duplicate that the client logged after a reconnection.
    """
    header = f"substring_index(text, {literal(grammar.SECTION_MARK)}, 1)"
    hand_id = f"coalesce({first_match(header, grammar.HAND_ID)}, '{UNKNOWN}')"
    numbered_hand = struct(hand_id=hand_id, hand_no="i + 1", hand_text="text")
    files = add_columns(
        _with_decoded_text(logs),
        by_id=f"sort_array(transform({_HAND_TEXTS}, (text, i) -> {numbered_hand}))",
    )

    # After sorting by id, a hand is a duplicate if the previous hand has the same id.
    previous_ids = "slice(array_prepend(by_id.hand_id, ''), 1, size(by_id))"
    flagged_hand = struct(
        "h.hand_no", "h.hand_id", "h.hand_text", is_repeat="h.hand_id = previous_id"
    )
    raw_hands = f"sort_array(zip_with(by_id, {previous_ids}, (h, previous_id) -> {flagged_hand}))"
    return add_columns(files, pieces=raw_hands).drop("by_id", "_text")


def _with_decoded_text(logs: DataFrame) -> DataFrame:
    """Add the decoded ``_text`` with LF line endings, checking for CR first as replacing costs far more."""
    decoded = add_columns(logs, _text=f"if({IS_LOG}, {_DECODED}, NULL)")
    for line_ending in (r"\r\n", r"\r"):
        normalized = (
            rf"if(contains(_text, '\r'), replace(_text, '{line_ending}', '\n'), _text)"
        )
        decoded = decoded.selectExpr(*logs.columns, f"{normalized} AS _text")
    return decoded

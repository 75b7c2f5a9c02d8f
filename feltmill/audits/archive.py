"""Data quality checks on converted rows: validity, duplicate conflicts and agreement with the site's labels."""

from pyspark.sql import DataFrame

from feltmill.functions.cards import is_card, disjoint_union, with_scores
from feltmill.functions.numbers import is_digits, level_number
from feltmill.functions.play import WAGERS, is_one_of
from feltmill.functions.sql import add_columns, literals, named, struct
from feltmill.model.fact import with_card_masks
from feltmill.model.rows import HAS_USABLE_IDS, kept_rows, usable_rows
from feltmill.operators.firsts import first_per_key
from feltmill.schema import (
    ACTION_COLUMNS,
    BOARD_SIZES,
    FILE_ORDER,
    HAND_KEY,
    HAND_RESULTS,
    PLAYER_HAND_KEY,
    STREETS,
)

# Prefix of the site's label for each hand category, from weakest to strongest.
LABEL_PREFIXES = (
    "high card",
    "a pair of",
    "two pair",
    "three of a kind",
    "a straight,",
    "a flush",
    "a full house",
    "four of a kind",
    "a straight flush",
    "a Royal Flush",
)

_ALL_CARDS = f"concat(owner_cards, revealed_cards, {', '.join(BOARD_SIZES)})"
_HAS_AMOUNT = f"coalesce({is_digits('get(pair, 1)')}, false)"

DEFECT_RULES = {
    "bad_id": f"NOT ({HAS_USABLE_IDS})",
    "bad_level": f"{level_number('level_label')} IS NULL",
    "bad_result": f"hand_result NOT IN ({literals(HAND_RESULTS)})",
    "bad_length": " OR ".join(
        [
            f"size({column}) <> 2"
            for column in ("blinds", "owner_cards", "revealed_cards")
        ]
        + [f"size({board}) NOT IN (0, {size})" for board, size in BOARD_SIZES.items()]
    ),
    "bad_card": f"exists({_ALL_CARDS}, card -> NOT {is_card('card')})",
    "repeated_card": " OR ".join(
        f"size(array_union(owner_cards, {board})) < size(owner_cards) + size({board})"
        for board in BOARD_SIZES
    ),
    "missing_amount": f"""exists(
        concat({", ".join(ACTION_COLUMNS)}),
        pair -> {is_one_of("get(pair, 0)", WAGERS)} AND NOT {_HAS_AMOUNT})""",
    "no_summary": "total_pot_log IS NULL",
}


def defective_rows(rows: DataFrame) -> DataFrame:
    """Return the deduplicated rows that match any of the :data:`DEFECT_RULES`, listing matches in ``defects``."""
    defect_exprs = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in DEFECT_RULES.items()
    )
    defective = add_columns(
        rows, defects=f"array_compact(array({defect_exprs}))"
    ).filter("size(defects) > 0")
    return first_per_key(defective, FILE_ORDER, ["converted_at"])


def find_duplicate_conflicts(rows: DataFrame) -> DataFrame:
    """Find hands duplicated across files and count the players whose records conflict.

    Records are compared by 64-bit hash, which keeps the action lists out of the shuffle.
    """
    column_groups = {
        "action": ACTION_COLUMNS,
        "outcome": ("hand_result", "balance", "total_pot_log"),
    }
    hash_exprs = {
        name: f"xxhash64(to_json({struct(*columns)}))"
        for name, columns in column_groups.items()
    }
    hashed = add_columns(usable_rows(rows), **hash_exprs)
    hands = hashed.groupBy(*HAND_KEY).agg(
        *named(
            files="count(DISTINCT source_file)",
            owners="count(DISTINCT owner_name)",
            first_file="min(source_file)",
        )
    )
    mismatch_flags = {
        f"{name}_differs": f"min({name}) <> max({name})" for name in column_groups
    }
    players = hashed.groupBy(*PLAYER_HAND_KEY).agg(
        *named(player_files="count(DISTINCT source_file)", **mismatch_flags)
    )
    conflict_counts = {
        f"{name}_conflicts": f"count_if({name}_differs)" for name in column_groups
    }
    return (
        hands.filter("files > 1")
        .join(players, list(HAND_KEY))
        .groupBy(*hands.columns)
        .agg(
            *named(
                players="count(*)",
                players_missing="count_if(player_files < files)",
                **conflict_counts,
            )
        )
    )


def label_confusion_matrix(rows: DataFrame) -> DataFrame:
    """Build a confusion matrix of the site's hand category labels against those computed from the cards."""
    last_board_cases = " ".join(
        f"WHEN size(board_{street}) > 0 THEN {street}_mask" for street in STREETS[:0:-1]
    )
    labelled = with_card_masks(kept_rows(rows).filter("card_combination IS NOT NULL"))
    scored_hands = with_scores(
        add_columns(labelled, board_mask=f"CASE {last_board_cases} ELSE 0L END"),
        score=disjoint_union("revealed_mask", "board_mask"),
    )
    prefix_cases = " ".join(
        f"WHEN startswith(card_combination, '{prefix}') THEN {score}"
        for score, prefix in enumerate(LABEL_PREFIXES, start=1)
    )
    scores = add_columns(
        scored_hands,
        label_score=f"CASE {prefix_cases} ELSE 0 END",
        computed_score="coalesce(score, 0)",
    )
    counts = scores.groupBy("label_score", "computed_score").agg(
        *named(showdowns="count(*)")
    )
    return add_columns(counts, agree="label_score = computed_score AND label_score > 0")

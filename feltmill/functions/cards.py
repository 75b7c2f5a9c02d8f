"""Encode card sets as 64-bit masks and evaluate poker hands with bitwise operations.

Each suit occupies a 16-bit lane in which bit 1 is the deuce and bit 13 the ace; bit 0 is reserved
for the low ace. Evaluation needs no loops or lookup tables, so it runs inside
whole-stage code generation.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from feltmill.functions.sql import aliased, add_columns, literals

RANKS = "23456789TJQKA"
SUITS = "shdc"
DECK = tuple(rank + suit for rank in RANKS for suit in SUITS)
HOLE_SIZE = 2
FULL_BOARD = 5

# Hand categories from weakest to strongest. A category's score is its 1-based index.
HAND_CATEGORIES = (
    "High Card",
    "One Pair",
    "Two Pair",
    "Three of a Kind",
    "Straight",
    "Flush",
    "Full House",
    "Four of a Kind",
    "Straight Flush",
    "Royal Flush",
)

BITS_PER_SUIT = 16
_ALL_SUITS_MASK = sum(1 << (BITS_PER_SUIT * suit) for suit in range(len(SUITS)))
_TENS_MASK = _ALL_SUITS_MASK << (RANKS.index("T") + 1)

# A card's 1-based index in this list is its bit position. Each lane is padded with its suit's ace,
# which is safe because lookups return the first occurrence.
_CARDS_BY_BIT = ",".join(
    rank + suit for suit in SUITS for rank in RANKS.ljust(BITS_PER_SUIT, RANKS[-1])
)


def is_card(card: str) -> str:
    """Check whether the string is a valid card: a rank followed by a suit."""
    return f"({card} IN ({literals(DECK)}))"


def rank_value(card: str) -> str:
    """Return the card's rank from 1 (deuce) to 13 (ace), or 0 for an unknown rank."""
    return f"instr('{RANKS}', substring({card}, 1, 1))"


def with_masks(
    rows: DataFrame, holes: Mapping[str, str], boards: Mapping[str, str]
) -> DataFrame:
    """Add a bitmask column for each card array in ``holes`` (two cards) and ``boards`` (up to five).

    A mask is null if any card is missing, malformed or duplicated.
    """

    def build_mask(cards: str, length: int) -> str:
        positions = (
            f"coalesce(find_in_set(get({cards}, {n}), '{_CARDS_BY_BIT}'), 0)"
            for n in range(length)
        )
        return f"~1L & ({' | '.join(f'shiftleft(1L, {position})' for position in positions)})"

    masks = {name: build_mask(cards, HOLE_SIZE) for name, cards in holes.items()}
    masks |= {name: build_mask(cards, FULL_BOARD) for name, cards in boards.items()}
    sizes = dict.fromkeys(holes, HOLE_SIZE) | {
        name: f"size({cards})" for name, cards in boards.items()
    }
    validated_masks = {
        name: f"if(bit_count({name}) = {size}, {name}, NULL)"
        for name, size in sizes.items()
    }
    return add_columns(rows, **masks).selectExpr(
        *rows.columns, *aliased(**validated_masks)
    )


def disjoint_union(left: str, right: str) -> str:
    """Return the union of two masks, or null if either is null or they overlap."""
    return f"if(({left} & {right}) = 0, {left} | {right}, NULL)"


def max_suit_count(mask: str) -> str:
    """Return the number of cards in the mask's most frequent suit."""
    return f"greatest({', '.join(f'bit_count({lane})' for lane in suit_lanes(mask))})"


def hand_category_name(score: str) -> str:
    """Return the hand category name for a score."""
    return f"get(array({literals(HAND_CATEGORIES)}), {score} - 1)"


def with_scores(rows: DataFrame, **masks: str) -> DataFrame:
    """Add a column for each named mask with the score (1 to 10) of its best hand category."""
    return _with_ratings(rows, masks, [_suit_masks, _rank_sets], _score)


def with_strengths(rows: DataFrame, **masks: str) -> DataFrame:
    """Add a hand strength column for each named seven-card mask; the higher value wins at showdown."""
    return _with_ratings(
        rows,
        masks,
        [_suit_masks, _rank_sets, _best_ranks, _deciding_ranks, _kickers],
        _strength,
    )


def suit_lanes(mask: str) -> list[str]:
    """Split a card mask into one rank bitmask per suit."""
    return [
        f"(shiftright({mask}, {BITS_PER_SUIT * suit}) & {2**BITS_PER_SUIT - 1})"
        for suit in range(len(SUITS))
    ]


def _with_ratings(
    rows: DataFrame,
    masks: Mapping[str, str],
    steps: list[Callable[[str], dict]],
    rating_fn: Callable[[str], str],
) -> DataFrame:
    """Add a rating per mask. Each step adds temporary ``_<mask>_<key>`` columns for later steps and ``rating_fn``."""
    df = add_columns(rows, **{f"_{name}": mask for name, mask in masks.items()})
    for step in steps:
        columns = {
            f"_{name}_{key}": expr
            for name in masks
            for key, expr in step(f"_{name}").items()
        }
        df = add_columns(df, **columns)
    return df.selectExpr(
        *rows.columns, *aliased(**{name: rating_fn(f"_{name}") for name in masks})
    )


def _suit_masks(mask: str) -> dict[str, str]:
    """Build the per-suit and low-ace masks. They are non-nullable, so downstream codegen skips null checks."""
    non_null_mask = f"coalesce({mask}, 0L)"
    return {
        **dict(zip(SUITS, suit_lanes(non_null_mask), strict=True)),
        "with_low_aces": f"{non_null_mask} | (shiftright({non_null_mask}, {len(RANKS)}) & {_ALL_SUITS_MASK})",
    }


def _rank_sets(mask: str) -> dict[str, str]:
    """Build masks of the ranks that occur at least once (including the low ace), twice, three and four times."""
    s, h, d, c = (f"{mask}_{suit}" for suit in SUITS)
    return {
        "ranks": " | ".join(suit_lanes(f"{mask}_with_low_aces")),
        "pairs": f"({s} & {h}) | ({d} & {c}) | (({s} | {h}) & ({d} | {c}))",
        "trips": f"({s} & {h} & ({d} | {c})) | ({d} & {c} & ({s} | {h}))",
        "quads": f"{s} & {h} & {d} & {c}",
    }


def _runs(bits: str) -> str:
    """Return a mask marking the lowest bit of every run of five consecutive set bits."""
    return f"({' & '.join([bits, *(f'shiftright({bits}, {shift})' for shift in range(1, 5))])})"


def _score(mask: str) -> str:
    suited_runs = _runs(f"{mask}_with_low_aces")
    return f"""CASE
        WHEN {mask} IS NULL THEN NULL
        WHEN {suited_runs} <> 0 THEN if(({suited_runs} & {_TENS_MASK}) <> 0, 10, 9)
        WHEN {mask}_quads <> 0 THEN 8
        WHEN {mask}_trips <> 0 AND bit_count({mask}_pairs) > 1 THEN 7
        WHEN {" OR ".join(f"bit_count({mask}_{suit}) >= 5" for suit in SUITS)} THEN 6
        WHEN {_runs(f"{mask}_ranks")} <> 0 THEN 5
        WHEN {mask}_trips <> 0 THEN 4
        ELSE 1 + least(bit_count({mask}_pairs), 2)
    END"""


def _clear_lowest_bit(bits: str, threshold: int | str) -> str:
    """Clear the lowest set bit if more than ``threshold`` bits are set."""
    return f"({bits} & ({bits} - if(bit_count({bits}) > {threshold}, 1, 0)))"


def _best_ranks(mask: str) -> dict[str, str]:
    return {
        "score": _score(mask),
        "flush": " | ".join(
            f"if(bit_count({mask}_{suit}) >= 5, {mask}_{suit}, 0L)" for suit in SUITS
        ),
        "suited_runs": _runs(f"{mask}_with_low_aces"),
        "top_pairs": _clear_lowest_bit(f"{mask}_pairs", 2),
        "top_trips": _clear_lowest_bit(f"{mask}_trips", 1),
    }


def _deciding_ranks(mask: str) -> dict[str, str]:
    """Return the category's main ranks, the kicker candidates and the number of kickers to keep.

    A straight has no main ranks; ties are broken by the highest starting rank among its runs.
    """
    return {
        "main": f"""CASE
            WHEN {mask}_score IN (2, 3) THEN {mask}_top_pairs
            WHEN {mask}_score IN (4, 7) THEN {mask}_top_trips
            ELSE {mask}_quads END""",
        "spare": f"""CASE
            WHEN {mask}_score >= 9 THEN {" | ".join(suit_lanes(f"{mask}_suited_runs"))}
            WHEN {mask}_score = 8 THEN {mask}_ranks & ~1 & ~{mask}_quads
            WHEN {mask}_score = 7 THEN {mask}_pairs & ~{mask}_top_trips
            WHEN {mask}_score = 6 THEN {mask}_flush
            WHEN {mask}_score = 5 THEN {_runs(f"{mask}_ranks")}
            ELSE {mask}_ranks & ~1 & ~{mask}_top_pairs END""",
        "counting": f"CASE {mask}_score WHEN 1 THEN 5 WHEN 2 THEN 3 WHEN 4 THEN 2 WHEN 6 THEN 5 ELSE 1 END",
    }


def _kickers(mask: str) -> dict[str, str]:
    return {"kickers": _clear_lowest_bit(f"{mask}_spare", f"{mask}_counting")}


def _strength(mask: str) -> str:
    """Pack the score, main ranks and kickers into one sortable integer.

    Seven cards leave at most two excess kicker candidates, and ``_kickers`` has already removed one.
    """
    kickers = _clear_lowest_bit(f"{mask}_kickers", f"{mask}_counting")
    return f"shiftleft(bigint({mask}_score), {2 * BITS_PER_SUIT}) | shiftleft({mask}_main, {BITS_PER_SUIT}) | {kickers}"

"""Compute heads-up showdown equity: the probability that one hand beats another on a complete board.

Boards are generated as rows and evaluated with the bitwise operations in :mod:`feltmill.functions.cards`.
They are aggregated in the stage that generates them, so they are never materialized or shuffled.
"""

from itertools import combinations

from pyspark.sql import DataFrame

from feltmill.functions.cards import (
    DECK,
    FULL_BOARD,
    BITS_PER_SUIT,
    RANKS,
    SUITS,
    suit_lanes,
    with_strengths,
)
from feltmill.functions.sql import aliased, add_columns, named, struct

MATCHUP_KEY = ("first_mask", "second_mask", "board_mask")

# Number of five-card Monte Carlo samples per preflop matchup. Over half contain no duplicate card, which
# keeps the standard error of the equity estimate below 0.009.
PREFLOP_SAMPLES = 6000


def with_canonical_suits(matchups: DataFrame) -> DataFrame:
    """Canonicalize the :data:`MATCHUP_KEY` masks so that matchups differing only by a suit permutation are equal."""
    lanes_by_suit = zip(*map(suit_lanes, MATCHUP_KEY), strict=True)
    suit_structs = ", ".join(
        struct(**dict(zip(MATCHUP_KEY, lanes, strict=True))) for lanes in lanes_by_suit
    )
    masks = {
        name: " | ".join(
            f"shiftleft(_suits[{suit}].{name}, {BITS_PER_SUIT * suit})"
            for suit in range(len(SUITS))
        )
        for name in MATCHUP_KEY
    }
    return add_columns(
        matchups, _suits=f"sort_array(array({suit_structs}))"
    ).selectExpr(*aliased(**{name: masks.get(name, name) for name in matchups.columns}))


def compute_equities(matchups: DataFrame) -> DataFrame:
    """Compute the first hand's ``equity`` for each distinct :data:`MATCHUP_KEY`, counting a tie as half a win.

    Postflop equity is exact. Preflop equity is estimated from samples seeded only by the cards, so
    it is deterministic across runs and retries.
    """
    boards = generate_full_boards(matchups)
    for side in ("first", "second"):
        boards = with_strengths(
            _break_codegen_stage(boards), **{side: f"{side}_mask | board"}
        )
    return boards.groupBy(*MATCHUP_KEY).agg(
        *named(equity="(avg(sign(first - second)) + 1) / 2")
    )


def generate_full_boards(matchups: DataFrame) -> DataFrame:
    """Expand each :data:`MATCHUP_KEY` to every possible complete ``board``, or to a random sample preflop."""
    # Each deal is encoded as a base-52 integer with one digit per remaining board card.
    deals = add_columns(matchups, missing=f"{FULL_BOARD} - bit_count(board_mask)")
    num_draws = f"if(board_mask = 0, {PREFLOP_SAMPLES}, int(pow({len(DECK)}, missing)))"
    # Turn and river order does not affect the result, so generate each unordered pair once.
    pairs = ", ".join(
        str(turn + len(DECK) * river)
        for turn, river in combinations(range(len(DECK)), 2)
    )
    deals = add_columns(
        deals,
        draw=f"explode(if(missing = 2, array({pairs}), sequence(0, {num_draws} - 1)))",
    )
    random_deal = "shiftrightunsigned(xxhash64(first_mask, second_mask, draw), 1)"
    deals = add_columns(deals, deal=f"if(board_mask = 0, {random_deal}, draw)")
    deals = add_columns(
        deals,
        **{
            f"card{n}": f"int(deal DIV {len(DECK) ** n} % {len(DECK)})"
            for n in range(FULL_BOARD)
        },
    )
    card_bits = (
        f"if(missing > {n}, shiftleft(2L, int(card{n} DIV {len(RANKS)}) * {BITS_PER_SUIT} + card{n} % {len(RANKS)}), 0L)"
        for n in range(FULL_BOARD)
    )
    boards = add_columns(
        deals,
        board=f"(board_mask | {' | '.join(card_bits)}) & ~(first_mask | second_mask)",
    )
    return boards.filter(f"bit_count(board) = {FULL_BOARD}").select(
        *MATCHUP_KEY, "board"
    )


def _break_codegen_stage(df: DataFrame) -> DataFrame:
    """Force a whole-stage codegen boundary without changing the rows or their partitioning.

    Fusing board generation and both evaluations would exceed the JVM's 8,000-byte method limit for JIT compilation.
    """
    return df.coalesce(2**31 - 1)

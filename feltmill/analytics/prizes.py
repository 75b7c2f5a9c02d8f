"""Final-table prize equity under the Independent Chip Model (ICM)."""

from pyspark.sql import DataFrame

from feltmill.functions.sql import add_columns, named, struct
from feltmill.model.hands import HAND
from feltmill.model.rows import kept_rows
from feltmill.operators.joins import lookup_join
from feltmill.schema import HAND_KEY
from feltmill.sources.scratch import materialize


def prize_equities(rows: DataFrame) -> DataFrame:
    """Return each player's chip share, ICM equity, and actual place and prize for every final-table hand.

    ICM assigns each place in turn to a remaining player, with probability proportional to stack size.
    """
    hands = _with_subset_probabilities(_final_table_hands(rows))
    # Sum over every subset of opponents that could finish ahead, with the player taking the next place.
    equity_per_chip = """aggregate(
        filter(sequence(0, size(leads) - 1), placed -> bit_get(placed, number) = 0),
        0D,
        (total, placed) -> total + leads[placed] * seats[bit_count(placed)].prize)"""
    player_struct = struct(
        "seat.player",
        players_left="size(seats)",
        chip_share="seat.start_stack / chips_left[0]",
        prize_equity=f"seat.start_stack * {equity_per_chip}",
        place="seat.place",
        prize="seat.prize",
    )
    return hands.selectExpr(
        *HAND_KEY, f"inline(transform(seats, (seat, number) -> {player_struct}))"
    )


def _final_table_hands(rows: DataFrame) -> DataFrame:
    """Return hands whose N players all have chips and finished in places 1 to N, with ``seats`` sorted by place."""
    entry_key = ["tourn_id", "player"]
    seats = materialize(
        kept_rows(rows).select(
            *HAND_KEY, "player", "seat", "start_stack", "final_rank", "prize"
        )
    )
    standings = seats.groupBy(*entry_key).agg(
        *named(place="max(final_rank)", prize="coalesce(max(prize), 0D)")
    )
    return (
        lookup_join(seats.drop("prize"), standings, entry_key)
        .groupBy(*HAND)
        .agg(
            *named(
                seats=f"sort_array(collect_list({struct('place', 'player', 'seat', 'start_stack', 'prize')}))"
            )
        )
        .filter("size(seats) >= 2 AND seats.place = sequence(1L, size(seats))")
        .filter(
            "size(array_distinct(seats.seat)) = size(seats) AND forall(seats, seat -> seat.start_stack > 0)"
        )
    )


def _with_subset_probabilities(hands: DataFrame) -> DataFrame:
    """Add two arrays indexed by player-subset bitmask: at most 1,024 subsets instead of 10! permutations.

    ``chips_left`` is the total stack of the players outside the subset. ``leads`` is the probability that
    the subset takes the top places, divided by ``chips_left``. Multiplying it by a remaining player's stack
    gives the probability that the subset takes the top places and that player finishes next.
    """
    indices = "sequence(0, size(seats) - 1)"
    chip_sum = f"aggregate({indices}, 0D, (total, n) -> total + if(bit_get(placed, n) = 0, seats[n].start_stack, 0D))"
    last_in_subset_prob = "if(bit_get(placed, n) = 1, known[placed - shiftleft(1, n)] * seats[n].start_stack, 0D)"
    hands = add_columns(
        hands,
        chips_left=f"transform(sequence(0, shiftleft(1, size(seats)) - 2), placed -> {chip_sum})",
    )
    return add_columns(
        hands,
        leads=f"""aggregate(
            sequence(1, size(chips_left) - 1),
            array(1 / chips_left[0]),
            (known, placed) -> array_append(
                known, aggregate({indices}, 0D, (total, n) -> total + {last_in_subset_prob}) / chips_left[placed]))""",
    )

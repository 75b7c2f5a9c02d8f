"""Shared predicates on action verbs, action lists and hand results, used to compute statistics."""

from collections.abc import Sequence

from feltmill.functions.sql import literals

AGGRESSIVE = ("bets", "raises")
WAGERS = ("calls", *AGGRESSIVE)
RESPONSES = ("folds", "calls", "raises")
DECISIONS = ("folds", "checks", *WAGERS)

POSTFLOP_ACTIONS = "concat(flop_actions, turn_actions, river_actions)"

# Lower bounds of the medium and deep stack bands, in big blinds. Shorter stacks play push-or-fold.
MEDIUM_STACK = 15
DEEP_STACK = 40


def is_one_of(verb: str, verbs: Sequence[str]) -> str:
    """Check whether a verb is one of ``verbs``."""
    return f"({verb} IN ({literals(verbs)}))"


def count_verbs(actions: str, verbs: Sequence[str]) -> str:
    """Count the ``[verb, amount]`` pairs in an action list whose verb is in ``verbs``."""
    return f"size(filter({actions}, pair -> {is_one_of('get(pair, 0)', verbs)}))"


def has_verb(actions: str, verbs: Sequence[str]) -> str:
    """Check whether an action list contains any of ``verbs``."""
    return f"({count_verbs(actions, verbs)} > 0)"


def won(result: str = "hand_result") -> str:
    """Check whether the player won a pot."""
    return f"startswith({result}, 'won')"


def reached_showdown(result: str = "hand_result") -> str:
    """Check whether the player reached showdown."""
    return f"endswith({result}, 'at showdown')"


def position_name(seat_position: str) -> str:
    """Return the seat's position, or ``other`` if it is neither the button nor a blind."""
    return f"coalesce({seat_position}, 'other')"


def stack_band(stack_bb: str) -> str:
    """Bucket a stack size in big blinds as ``short``, ``medium``, ``deep`` or ``unknown``."""
    return f"""CASE
        WHEN {stack_bb} < {MEDIUM_STACK} THEN 'short'
        WHEN {stack_bb} < {DEEP_STACK} THEN 'medium'
        WHEN {stack_bb} >= {DEEP_STACK} THEN 'deep'
        ELSE 'unknown'
    END"""


# Flags for each converted row: voluntarily put chips in the pot, raised preflop, saw the flop.
VPIP = has_verb("preflop_actions", WAGERS)
PFR = has_verb("preflop_actions", ["raises"])
SAW_FLOP = f"(size(board_flop) > 0 AND NOT {has_verb('preflop_actions', ['folds'])})"

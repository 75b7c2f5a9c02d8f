"""Parse player-level fields for each seated player in a hand.

A player's lines are found by replacing the nickname with a placeholder character, so nicknames match
literally and in full, and every pattern is a constant compiled once per task. Replacement and regex
matching cost several times as much as a substring search, so one is used first to skip most inputs.
"""

from pyspark.sql import DataFrame

from feltmill.functions.numbers import array_sum
from feltmill.functions.sql import add_columns, literal
from feltmill.functions.text import (
    all_matches,
    all_numbers,
    first_match,
    first_number,
    matches,
)
from feltmill.parsing import grammar
from feltmill.schema import STREETS, WON_UNCONTESTED

# Parsed hand fields required to extract the player-level fields.
PLAYER_SOURCE_FIELDS = (
    "seat_lines",
    "ante",
    "hand_text",
    "header",
    "summary",
    *(f"{street}_text" for street in STREETS),
)

_MARKED_LINE = literal("\n" + grammar.PLAYER_PLACEHOLDER)


def _marked(text: str) -> str:
    """Replace the nickname with the placeholder wherever it starts a line; empty if no line matches."""
    return (
        f"if(contains({text}, own_line), replace({text}, own_line, {_MARKED_LINE}), '')"
    )


def _if_contains(text: str, substring: str, value: str) -> str:
    """Build an expression that returns ``value`` if ``text`` contains ``substring``, otherwise null."""
    return f"if(contains({text}, {literal(substring)}), {value}, NULL)"


def parse_players(hands: DataFrame, lenient: bool = False) -> DataFrame:
    """Return one parsed row per seat line. ``hands`` must include :data:`PLAYER_SOURCE_FIELDS`.

    ``seat_line`` is 1-based within each hand. Clients write a trailing space after ``folds`` and
    ``checks``, which is required to parse them as actions; ``lenient`` makes it optional for trimmed logs.
    """
    # Most hands have no award, show or all-in, so check once per hand to skip the per-player searches.
    sources = add_columns(
        hands,
        award_text="""CASE WHEN contains(hand_text, ' wins ')
            OR contains(hand_text, 'finished the tournament') THEN hand_text END""",
        shows_text="CASE WHEN contains(hand_text, ': shows [') THEN hand_text END",
        posts_text=first_match("header", grammar.FROM_FIRST_POST),
        has_all_in="contains(hand_text, 'all-in')",
        uncalled_text=f"array_join({all_matches('hand_text', grammar.UNCALLED_LINE, 0)}, '')",
    )
    lines = sources.selectExpr("*", "posexplode(seat_lines) AS (seat_index, seat_text)")
    seats = add_columns(
        lines,
        seat_line="seat_index + 1",
        seat=f"CAST(substring(seat_text, {grammar.SEAT_LABEL.index('0') + 1}, 1) AS bigint)",
        player=first_match("seat_text", grammar.SEAT_LINE),
    )
    with_prefixes = add_columns(
        seats,
        own_line=r"concat('\n', player)",
        own_summary=r"concat('\nSeat ', seat, ': ', player, ' ')",
    )
    after_prefix = "substring(summary, summary_place + length(own_summary))"
    player_texts = add_columns(
        add_columns(with_prefixes, summary_place="instr(summary, own_summary)"),
        after_nickname=f"substring(seat_text, {len(grammar.SEAT_LABEL)} + length(player) + 1)",
        tail=rf"if(summary_place > 0, substring_index({after_prefix}, '\n', 1), '')",
        own_posts=_marked("posts_text"),
        own_awards=f"if(award_text IS NULL, NULL, {_marked('award_text')})",
        **{f"own_{street}": _marked(f"{street}_text") for street in STREETS},
    )
    return add_columns(
        add_columns(player_texts, **_moves(lenient)),
        **_stack_and_post_exprs(),
        **_actions(),
        **_outcome_exprs(),
        **_award_exprs(),
    )


def _stack_and_post_exprs() -> dict[str, str]:
    return {
        "start_stack": first_number("after_nickname", grammar.STACK),
        "bounty": _if_contains(
            "after_nickname",
            "bounty",
            first_number("after_nickname", grammar.SEAT_BOUNTY),
        ),
        "posted_ante": f"if(ante IS NULL, NULL, {first_number('own_posts', grammar.POSTED_ANTE)})",
        "posted_blind": _if_contains(
            "own_posts", "blind", first_number("own_posts", grammar.POSTED_BLIND)
        ),
        "seat_position": _if_contains(
            "tail", "(", first_match("tail", grammar.POSITION)
        ),
    }


def _moves(lenient: bool) -> dict[str, str]:
    pattern = grammar.LENIENT_ACTION if lenient else grammar.ACTION
    return {
        f"{street}_moves": f"if(own_{street} <> '', {all_matches(f'own_{street}', pattern)}, array())"
        for street in STREETS
    }


def _actions() -> dict[str, str]:
    def is_all_in(text: str) -> str:
        return f"has_all_in AND {matches(text, grammar.ALL_IN)}"

    amount = "if(contains(action, ' '), substring_index(action, ' ', -1), '')"
    action_pair = f"array(substring_index(action, ' ', 1), {amount})"
    exprs = {"ante_all_in": f"ante IS NOT NULL AND {is_all_in(_marked('header'))}"}
    for street in STREETS:
        raw_actions = f"{street}_moves"
        exprs[f"{street}_actions"] = f"""if(
            size({raw_actions}) > 0,
            transform({raw_actions}, action -> {action_pair}),
            array(array('', '')))"""
        exprs[f"{street}_all_in"] = is_all_in(f"own_{street}")
    return exprs


def _outcome_exprs() -> dict[str, str]:
    result_entries = ", ".join(
        f"'{word}', '{result}'" for word, result in grammar.RESULT_WORDS.items()
    )
    last_result_word = f"try_element_at({all_matches('tail', grammar.RESULT_WORD)}, -1)"
    showdown_cards = _if_contains(
        "tail", "[", first_match("tail", grammar.SHOWDOWN_CARDS)
    )
    player_shows = f"if(contains(shows_text, concat(player, ': shows [')), {_marked('shows_text')}, NULL)"
    shown_cards = first_match(
        first_match(player_shows, grammar.SHOWS_LINE), grammar.SHOWN_CARDS
    )
    cards = f"coalesce(split(coalesce({showdown_cards}, {shown_cards}), ' '), array())"
    returned_to_player = f"concat('{grammar.RETURNED_TO}', player)"
    player_uncalled_bets = f"""if(
        contains(uncalled_text, player), replace(uncalled_text, {returned_to_player}, {literal(grammar.PLAYER_PLACEHOLDER)}), NULL)"""
    return {
        "hand_result": f"coalesce(map({result_entries})[{last_result_word}], '{WON_UNCONTESTED}')",
        "revealed_cards": f"slice(concat({cards}, array(NULL, NULL)), 1, 2)",
        "card_combination": _if_contains(
            "tail", "showed", first_match("tail", grammar.COMBINATION)
        ),
        "balance": _if_contains("tail", " (", first_number("tail", grammar.BALANCE)),
        "uncalled_returned": array_sum(
            all_numbers(player_uncalled_bets, grammar.UNCALLED_AMOUNT)
        ),
    }


def _award_exprs() -> dict[str, str]:
    places = f"try_cast({all_matches('own_awards', grammar.PLACE)} AS array<bigint>)"
    ticket_value = first_number(
        first_match("own_awards", grammar.TICKET_NAME), grammar.TICKET_VALUE
    )
    return {
        "final_rank": f"""coalesce(array_max({places}), CASE
            WHEN {matches("own_awards", grammar.VICTORY)} THEN 1
            WHEN {matches("own_awards", grammar.OUT_WITHOUT_PLACE)} THEN 0
            ELSE -1
        END)""",
        "prize": f"coalesce({first_number('own_awards', grammar.CASH_PRIZE)}, {ticket_value})",
        "bounty_won": array_sum(all_numbers("own_awards", grammar.BOUNTY_CASH)),
    }

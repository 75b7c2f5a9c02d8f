"""Tests for the column-level card, timestamp and number functions."""

import random
from datetime import datetime
from decimal import Decimal

from feltmill.functions import cards, clock, numbers
from feltmill.functions.sql import add_columns, literal
from feltmill.sources.tables import create_small_df
from tests.support.compare import collect_rows
from tests.support.plain_poker import best_hand


def evaluate_expression(spark, expression: str, texts) -> dict:
    """Evaluate an expression over the string column ``text`` and map each input to its result."""
    df = create_small_df(spark, [{"text": text} for text in texts], {"text": "string"})
    return {
        row["text"]: row["result"]
        for row in collect_rows(add_columns(df, result=expression))
    }


def ranked(spark, hands: list[list[str]]) -> list[dict]:
    df = create_small_df(
        spark, [{"cards": hand} for hand in hands], {"cards": "array<string>"}
    )
    masks_df = cards.with_masks(
        df.repartition(2), {"hole": "cards"}, {"board": "slice(cards, 3, 9)"}
    )
    combined_mask = cards.disjoint_union("hole", "board")
    scored_df = cards.with_strengths(
        cards.with_scores(masks_df, score=combined_mask), strength=combined_mask
    )
    return collect_rows(add_columns(scored_df, name=cards.hand_category_name("score")))


def test_hand_categories_and_edge_cases(spark):
    expected = {
        "As Ks Qs Js Ts 2d 2c": "Royal Flush",
        "As 2s 3s 4s 5s Ks": "Straight Flush",
        "9h 9d 9s 9c Ah Ad As": "Four of a Kind",
        "9h 9d 9s Ah Ad As": "Full House",
        "As Ks Qs Js Td 2s": "Flush",
        "Ah 2d 3s 4c 5h": "Straight",
        "7h 7d 7s Kc 2h": "Three of a Kind",
        "7h 7d Ks Kc 2h 2d": "Two Pair",
        "7h 7d": "One Pair",
        "Qh Kd As 2c 3h": "High Card",
        "2s 3s 4s 5s": "High Card",
        **dict.fromkeys(
            [
                "Ah",
                "Ah Ah",
                "Ah Kd Ah 2c 3c",
                "Ah 10d",
                "ah Kd",
                "Ah Kd ?? 2c 3c",
                "Ah Kdd",
            ]
        ),
    }
    rows = ranked(spark, [hand.split() for hand in expected])
    assert {" ".join(row["cards"]): row["name"] for row in rows} == expected


def test_hand_ranking_matches_brute_force(spark):
    rng = random.Random(1)
    decks = [
        cards.DECK,
        [card for card in cards.DECK if card[1] in "sh"],
        [card for card in cards.DECK if card[0] in "A23456" and card[1] in "dc"],
        [card for card in cards.DECK if card[0] in "89TJQKA" and card[1] in "sc"],
        [card for card in cards.DECK if card[0] in "27KA"],
    ]
    hands = [
        rng.sample(deck, size)
        for deck in decks
        for size in (5, 6, 7, 7, 7)
        for _ in range(150)
    ]
    rows = [{**row, "best": best_hand(row["cards"])} for row in ranked(spark, hands)]
    assert [row["score"] for row in rows] == [row["best"][0] for row in rows]
    assert {row["score"] for row in rows} == set(range(1, 11))

    pairs = sorted(
        {(row["best"], row["strength"]) for row in rows if len(row["cards"]) == 7}
    )
    assert all(
        a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:], strict=False)
    )


def test_eastern_to_cet_across_dst_transitions(spark):
    expected = {
        "2024/01/15 9:5:3": datetime(2024, 1, 15, 15, 5, 3),
        "2024/07/15 9:00:00": datetime(2024, 7, 15, 14),
        "2024/03/10 1:59:59": datetime(2024, 3, 10, 7, 59, 59),
        "2024/03/10 2:30:00": datetime(2024, 3, 10, 8),
        "2024/03/10 3:30:00": datetime(2024, 3, 10, 8, 30),
        "2024/03/30 21:30:00": datetime(2024, 3, 31, 2, 30),
        "2024/03/31 2:30:00": datetime(2024, 3, 31, 7, 30),
        "2024/11/03 1:30:00": datetime(2024, 11, 3, 6, 30),
        "2024/11/03 2:00:00": datetime(2024, 11, 3, 8),
        **dict.fromkeys(["2024/02/30 1:00:00", "2024/02/03 24:00:00", None]),
    }
    assert (
        evaluate_expression(
            spark, clock.eastern_to_cet(clock.parse_timestamp("text")), expected
        )
        == expected
    )


def test_parses_roman_and_decimal_levels(spark):
    expected = {
        "I": 1,
        "xiv": 14,
        "XIV": 14,
        "014": 14,
        "IIX": 8,
        "MCMXC": 1990,
        "0": 0,
    }
    expected |= dict.fromkeys(["VVX", "", " V", "V\n", "X1", "1234567890", "ı", None])
    assert (
        evaluate_expression(spark, numbers.level_number("text"), expected) == expected
    )


def test_parses_amounts(spark):
    expected = {"40": 40, "2.5": 2.5, "-3": -3} | dict.fromkeys(
        ["", "T40", "NaN", "12d", "1,5", None]
    )
    assert evaluate_expression(spark, numbers.to_amount("text"), expected) == expected


def test_parses_buy_in_currency_and_cost(spark):
    expected = {
        "$0.74+$0.36+$0.10": ("$", Decimal("1.20")),
        "€2.28": ("€", Decimal("2.28")),
        "9100+900": ("play", 10000),
        "Freeroll": ("$", 0),
        **dict.fromkeys(["$1+€1", "$1+1", "$1+", "Unknown"], (None, None)),
    }
    expression = (
        f"struct({numbers.buy_in_currency('text')}, {numbers.buy_in_cost('text')})"
    )
    assert {
        text: tuple(result.values())
        for text, result in evaluate_expression(spark, expression, expected).items()
    } == expected


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "it's \\n not\n\r\\"
    assert evaluate_expression(spark, literal(text), [""]) == {"": text}

"""Brute-force reference poker hand evaluator that checks every five-card combination."""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations


def best_hand(cards: Sequence[str]) -> tuple:
    """Return the best hand's category score followed by its tie-breaking ranks."""
    return max(
        _rank_five(candidate) for candidate in combinations(cards, min(len(cards), 5))
    )


def equity(
    player_cards: list[str], opponent_cards: list[str], boards: Iterable[Sequence[str]]
) -> float:
    """Return the fraction of complete boards won by ``player_cards``, counting a tie as half a win."""
    scores = [
        (best_hand([*player_cards, *board]), best_hand([*opponent_cards, *board]))
        for board in boards
    ]
    return sum(
        (player > opponent) + (player == opponent) / 2 for player, opponent in scores
    ) / len(scores)


def _rank_five(cards: Sequence[str]) -> tuple:
    counts = Counter("23456789TJQKA".index(card[0]) + 2 for card in cards)
    ranks = sorted(counts, key=lambda rank: (counts[rank], rank), reverse=True)
    if ranks == [14, 5, 4, 3, 2]:
        ranks = [5, 4, 3, 2, 1]
    is_straight = len(ranks) == 5 and ranks[0] - ranks[4] == 4
    is_flush = len(cards) == 5 and len({card[1] for card in cards}) == 1
    if is_straight and is_flush:
        return 10 if ranks[0] == 14 else 9, *ranks
    group_sizes = tuple(counts[rank] for rank in ranks if counts[rank] > 1)
    group_score = {(): 1, (2,): 2, (2, 2): 3, (3,): 4, (3, 2): 7, (4,): 8}[group_sizes]
    return max(group_score, 5 * is_straight, 6 * is_flush), *ranks

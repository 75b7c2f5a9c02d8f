-- The category of every sound list of cards that occurs, found by counting ranks and suits.
-- uses: street_boards
WITH lists AS (
    SELECT DISTINCT unnest([owner_cards || board, revealed_cards || board, board]) AS cards
    FROM street_boards
), held AS (
    SELECT cards, strpos('23456789TJQKA', card[1]) + 1 AS rank, card[2] AS suit
    FROM lists, unnest(cards) AS dealt(card)
    WHERE len(cards) = len(list_distinct(
        list_filter(cards, lambda c: regexp_full_match(c, '[2-9TJQKA][shdc]'))))
), kinds AS (
    SELECT cards, max(copies) AS most, count(*) FILTER (copies >= 2) AS pairs
    FROM (SELECT cards, rank, count(*) AS copies FROM held GROUP BY ALL)
    GROUP BY cards
), flushes AS (
    SELECT cards, suit FROM held GROUP BY ALL HAVING count(*) >= 5
), runs AS (
    SELECT cards, top, suit
    FROM held
    JOIN range(5, 15) AS tops(top) ON rank BETWEEN top - 4 AND top OR (rank = 14 AND top = 5)
    GROUP BY cards, top, ROLLUP (suit)
    HAVING count(DISTINCT rank) = 5
), made AS (
    SELECT cards,
        CASE
            WHEN most = 4 THEN 8
            WHEN most = 3 THEN if(pairs > 1, 7, 4)
            ELSE 1 + least(pairs, 2)
        END AS category
    FROM kinds
    UNION ALL SELECT cards, 6 FROM flushes
    UNION ALL SELECT cards, CASE WHEN suit IS NULL THEN 5 WHEN top = 14 THEN 10 ELSE 9 END FROM runs
)
SELECT cards, max(category)::int AS score,
    ['High Card', 'One Pair', 'Two Pair', 'Three of a Kind', 'Straight', 'Flush', 'Full House',
        'Four of a Kind', 'Straight Flush', 'Royal Flush'][score] AS combination
FROM made
GROUP BY cards

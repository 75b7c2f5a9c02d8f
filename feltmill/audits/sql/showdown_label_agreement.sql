-- The combination computed from the cards against the one the site named.
-- uses: kept_rows, street_combinations
WITH rated AS (
    SELECT coalesce(revealed_score, 0) AS computed_score,
        coalesce(list_position(list_transform(
            ['high card', 'a pair of', 'two pair', 'three of a kind', 'a straight,', 'a flush',
                'a full house', 'four of a kind', 'a straight flush', 'a Royal Flush'],
            lambda opening: starts_with(card_combination, opening)), true), 0) AS label_score
    FROM kept_rows
    JOIN street_combinations USING (tourn_id, hand_id, player)
    WHERE card_combination IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tourn_id, hand_id, player
        ORDER BY list_position(['river', 'turn', 'flop', 'preflop'], street)) = 1
)
SELECT label_score, computed_score, count(*) AS showdowns,
    label_score = computed_score AND label_score <> 0 AS agree
FROM rated
GROUP BY label_score, computed_score

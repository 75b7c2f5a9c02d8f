-- How continuation bets and their success vary with the kind of flop.
-- uses: kept_rows, first_rows, card_scores, cbet_chances, last_wagers
WITH flops AS (
    SELECT tourn_id, hand_id,
        list_transform(board_flop, lambda card: strpos('23456789TJQKA', card[1])) AS ranks,
        list_unique(list_transform(board_flop, lambda card: card[2]))::int AS suits
    FROM first_rows
    JOIN card_scores ON cards = board_flop
    WHERE len(board_flop) = 3
)
SELECT '23456789TJQKA'[list_max(ranks)] AS high_rank, suits, list_unique(ranks) < 3 AS paired,
    count(*) AS flops, count(verb) AS chances, count(*) FILTER (verb = 'bets') AS cbets,
    count(*) FILTER (action_order = last_wager AND hand_result = 'won without showdown') AS takedowns
FROM flops
LEFT JOIN cbet_chances USING (tourn_id, hand_id)
LEFT JOIN last_wagers USING (tourn_id, hand_id)
LEFT JOIN kept_rows USING (tourn_id, hand_id, player)
GROUP BY high_rank, suits, paired

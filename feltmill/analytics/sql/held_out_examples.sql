-- The key and label of every held-out example of the three models.
-- uses: kept_rows, order_hand_events, rated_streets
SELECT * FROM (
    SELECT 'won' AS label_name, tourn_id, hand_id, player, hand_result LIKE 'won%' AS label
    FROM kept_rows
    WHERE player = owner_name AND len(board_flop) > 0 AND total_pot_log IS NOT NULL
        AND NOT list_contains(preflop_verbs, 'folds')
    UNION ALL
    SELECT 'folded', tourn_id, hand_id, player, verb = 'folds'
    FROM order_hand_events
    WHERE street <> 'preflop'
    QUALIFY verb IN ('folds', 'calls', 'raises') AND action_order
        > min(action_order) FILTER (verb = 'bets') OVER (PARTITION BY tourn_id, hand_id, street)
    UNION ALL
    SELECT 'improved', tourn_id, hand_id, player, revealed_score > board_score
    FROM kept_rows
    JOIN rated_streets USING (tourn_id, hand_id, player)
    WHERE player <> owner_name AND hand_result LIKE '%at showdown' AND street = 'river'
        AND len(board) > 0 AND revealed_score IS NOT NULL
)
WHERE tourn_id % 5 = 0

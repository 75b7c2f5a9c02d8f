-- Missing hands and re-entries, found by stacks that do not follow from the hand before.
-- uses: kept_rows, player_hand_net
SELECT tourn_id, hand_id, player,
    lag(hand_id) OVER history AS previous_hand_id,
    lag(start_stack + net_chips) OVER history AS expected_stack,
    start_stack,
    if(lag(final_rank) OVER history >= 0, 're_entry', 'unexplained') AS kind
FROM kept_rows
LEFT JOIN player_hand_net USING (tourn_id, hand_id, player)
WINDOW history AS (PARTITION BY tourn_id, player ORDER BY hand_id)
QUALIFY abs(start_stack - expected_stack) >= 0.005

-- How often the button raises an unopened pot, and what that earns.
-- uses: first_rows, fact_player_action, dim_hand, player_hand_net, last_wagers
SELECT coalesce(h.level_number, -1) AS level_number, h.ante IS NOT NULL AS has_ante,
    count(*) AS chances, count(*) FILTER (verb = 'raises') AS attempts,
    count(*) FILTER (
        verb = 'raises' AND action_order = last_wager AND hand_result = 'won without showdown'
    ) AS successes,
    avg(net_bb) FILTER (verb = 'raises') AS mean_net_bb
FROM fact_player_action
JOIN player_hand_net USING (tourn_id, hand_id, player)
JOIN dim_hand h USING (owner_name, tourn_id, hand_id)
JOIN (SELECT tourn_id, hand_id FROM first_rows WHERE seated >= 3) USING (tourn_id, hand_id)
LEFT JOIN last_wagers USING (tourn_id, hand_id)
WHERE seat_position = 'button' AND street = 'preflop' AND action_index = 1
    AND verb IN ('folds', 'calls', 'raises') AND coalesce(first_wager >= action_order, true)
GROUP BY 1, 2

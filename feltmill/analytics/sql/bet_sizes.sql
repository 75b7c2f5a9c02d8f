-- Every bet and raise relative to the pot before it.
-- uses: fact_player_action, dim_hand
SELECT table_size, street, verb, added_value / (total_pot - added_value) AS size
FROM fact_player_action
JOIN dim_hand USING (owner_name, tourn_id, hand_id)
WHERE verb IN ('bets', 'raises') AND total_pot > added_value

-- The other owners' events with a value from each dimension, and without the requesting people's nicknames.
-- archive: other_owners_rows
-- uses: fact_player_action, dim_tournament, dim_hand, dim_final_rank
SELECT tourn_id, hand_id, action_order, owner_name, player, seat, street, verb, added_value, total_pot,
    owner_c1, owner_c2, big_blind, first_hand_time_cet, final_rank
FROM (
    SELECT * REPLACE (if(player IN (SELECT r.owner_name FROM export_requests r), NULL, player) AS player)
    FROM fact_player_action
)
JOIN dim_hand USING (owner_name, tourn_id, hand_id)
JOIN dim_tournament USING (owner_name, tourn_id)
LEFT JOIN dim_final_rank USING (owner_name, tourn_id, player)

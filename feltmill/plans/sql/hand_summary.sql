-- Each owner's hand with its tournament's start, the owner's place and prize, and its events and chips.
-- uses: fact_player_action, dim_tournament, dim_hand, dim_final_rank
SELECT owner_name, tourn_id, hand_id, hand_time_cet, hand_time_local, ante,
    first_hand_time_cet, first_hand_time_local, final_rank, prize,
    coalesce(events, 0) AS events, coalesce(chips_added, 0) AS chips_added
FROM dim_hand
JOIN dim_tournament USING (owner_name, tourn_id)
LEFT JOIN (SELECT * FROM dim_final_rank WHERE player = owner_name) USING (owner_name, tourn_id)
LEFT JOIN (
    SELECT owner_name, tourn_id, hand_id, count(*) AS events, sum(added_value) AS chips_added
    FROM fact_player_action
    GROUP BY ALL
) USING (owner_name, tourn_id, hand_id)

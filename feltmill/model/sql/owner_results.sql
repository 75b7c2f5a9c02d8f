-- The hand dimension with the owner's own result, where there is one.
-- uses: dim_hand, player_hand_net
SELECT h.*, net_chips, net_bb
FROM dim_hand h
LEFT JOIN player_hand_net n
    ON n.tourn_id = h.tourn_id AND n.hand_id = h.hand_id AND n.player = h.owner_name

-- In which positions and with which stacks a three-bet pays.
-- uses: first_rows, fact_player_action, player_hand_net
WITH raised AS (
    SELECT tourn_id, hand_id,
        list({'player': player, 'place': coalesce(seat_position, 'other'), 'result': hand_result}
            ORDER BY action_order) AS raisers
    FROM fact_player_action
    WHERE street = 'preflop' AND verb = 'raises'
    GROUP BY tourn_id, hand_id
)
SELECT raisers[2].place AS raiser_position, raisers[1].place AS opener_position,
    CASE
        WHEN stack_bb IS NULL THEN 'unknown'
        WHEN stack_bb >= 40 THEN 'deep'
        WHEN stack_bb >= 15 THEN 'medium'
        ELSE 'short'
    END AS stack_band,
    count(*) AS three_bets,
    count(*) FILTER (raisers[2].result = 'won without showdown' AND board_flop = []) AS won_preflop,
    count(*) FILTER (len(raisers) > 2) AS reraised, avg(net_bb) AS mean_net_bb
FROM raised
JOIN first_rows USING (tourn_id, hand_id)
JOIN player_hand_net n USING (tourn_id, hand_id)
WHERE n.player = raisers[2].player AND n.player <> raisers[1].player
GROUP BY raiser_position, opener_position, stack_band

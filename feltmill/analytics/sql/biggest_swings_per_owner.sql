-- Each owner's ten biggest wins and ten biggest losses.
-- uses: owner_results
SELECT owner_name, if(net_bb > 0, 'win', 'loss') AS direction,
    (row_number() OVER (
        PARTITION BY owner_name, net_bb > 0 ORDER BY abs(net_bb) DESC, tourn_id, hand_id
    ))::int AS swing_rank,
    tourn_id, hand_id, hand_time_cet, big_blind, net_chips, net_bb
FROM owner_results
WHERE net_bb <> 0
QUALIFY swing_rank <= 10

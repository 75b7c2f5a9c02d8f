-- When the owners' bluffs work, and when they are a mistake.
-- uses: first_rows, fact_player_action, rated_streets, player_hand_net
WITH bluffs AS (
    SELECT street, f.hand_result, net_bb, added_value, total_pot - added_value AS pot,
        seated - (
            SELECT count(DISTINCT gone.player) FROM fact_player_action gone
            WHERE gone.tourn_id = f.tourn_id AND gone.hand_id = f.hand_id AND gone.verb = 'folds'
                AND gone.action_order < f.action_order) > 2 AS multiway
    FROM fact_player_action f
    JOIN rated_streets USING (tourn_id, hand_id, player, street)
    JOIN player_hand_net USING (tourn_id, hand_id, player)
    JOIN (SELECT tourn_id, hand_id, seated FROM first_rows) USING (tourn_id, hand_id)
    WHERE street <> 'preflop' AND verb = 'bets' AND player = owner_name
        AND f.owner_score = board_score
)
SELECT street,
    CASE WHEN added_value >= pot THEN 'large' WHEN 2 * added_value >= pot THEN 'medium' ELSE 'small' END
        AS size_band,
    multiway, count(*) AS bluffs,
    count(*) FILTER (hand_result = 'won without showdown') AS won_uncontested,
    avg(net_bb) AS mean_net_bb
FROM bluffs
WHERE pot > 0
GROUP BY street, size_band, multiway

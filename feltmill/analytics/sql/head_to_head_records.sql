-- For every two players who met: how often, and what each took from the other.
-- uses: kept_rows, player_hand_net
WITH seats AS (
    SELECT tourn_id, hand_id, player, hand_result LIKE '%at showdown' AS shown, net_bb,
        net_bb / sum(net_bb) FILTER (net_bb > 0) OVER (PARTITION BY tourn_id, hand_id) AS part
    FROM kept_rows
    LEFT JOIN player_hand_net USING (tourn_id, hand_id, player)
)
SELECT a.player AS player_a, b.player AS player_b, count(*) AS hands,
    count(DISTINCT tourn_id) AS tournaments, count(*) FILTER (a.shown AND b.shown) AS showdowns,
    coalesce(sum(-b.net_bb * a.part) FILTER (a.net_bb > 0 AND b.net_bb < 0), 0) AS a_won_bb,
    coalesce(sum(-a.net_bb * b.part) FILTER (b.net_bb > 0 AND a.net_bb < 0), 0) AS b_won_bb
FROM seats a
JOIN seats b USING (tourn_id, hand_id)
WHERE a.player < b.player
GROUP BY player_a, player_b

-- Each well-observed player's three rates.
-- uses: player_preflop_stats, order_hand_events
WITH late_play AS (
    SELECT player, avg((verb IN ('bets', 'raises'))::int) AS attack_share
    FROM order_hand_events
    WHERE street <> 'preflop' AND verb IN ('bets', 'raises', 'calls', 'checks')
    GROUP BY player
)
SELECT player, hands, vpip_rate, pfr_rate, coalesce(attack_share, 0) AS aggression
FROM player_preflop_stats
LEFT JOIN late_play USING (player)
WHERE hands >= 20

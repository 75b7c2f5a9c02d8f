-- Each player's preflop frequencies: voluntarily in the pot, raise and three-bet.
-- uses: kept_rows, order_hand_events
WITH chances AS (
    SELECT e.tourn_id, e.hand_id, e.player, e.verb
    FROM order_hand_events e
    JOIN order_hand_events r USING (tourn_id, hand_id, street)
    WHERE street = 'preflop' AND e.verb IN ('folds', 'calls', 'raises')
        AND r.verb = 'raises' AND r.action_order < e.action_order
    GROUP BY e.tourn_id, e.hand_id, e.player, e.verb, e.action_order
    HAVING count(*) = 1 AND min(r.player) <> e.player
), answers AS (
    SELECT tourn_id, hand_id, player, bool_or(verb = 'raises') AS three_bet FROM chances GROUP BY ALL
)
SELECT player, count(*) AS hands,
    count(*) FILTER (list_has_any(preflop_verbs, ['calls', 'bets', 'raises'])) AS vpip_hands,
    count(*) FILTER (list_contains(preflop_verbs, 'raises')) AS pfr_hands,
    count(three_bet) AS three_bet_chances, count(*) FILTER (three_bet) AS three_bets,
    vpip_hands / hands AS vpip_rate, pfr_hands / hands AS pfr_rate,
    three_bets / nullif(three_bet_chances, 0) AS three_bet_rate
FROM kept_rows
LEFT JOIN answers USING (tourn_id, hand_id, player)
GROUP BY player

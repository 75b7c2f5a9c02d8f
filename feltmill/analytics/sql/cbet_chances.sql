-- The flop event at which a hand's last preflop raiser could make a continuation bet.
-- uses: order_hand_events
WITH aggressors AS (
    SELECT tourn_id, hand_id, arg_max(player, action_order) AS player
    FROM order_hand_events
    WHERE street = 'preflop' AND verb = 'raises'
    GROUP BY tourn_id, hand_id
)
SELECT tourn_id, hand_id, player, verb, action_order
FROM order_hand_events e
JOIN aggressors USING (tourn_id, hand_id, player)
WHERE street = 'flop' AND action_index = 1 AND verb IN ('checks', 'bets') AND NOT EXISTS (
    SELECT 1 FROM order_hand_events b
    WHERE b.tourn_id = e.tourn_id AND b.hand_id = e.hand_id AND b.street = 'flop'
        AND b.verb IN ('bets', 'raises') AND b.action_order < e.action_order)

-- The place of each hand's first and last call, bet or raise.
-- uses: order_hand_events
SELECT tourn_id, hand_id, min(action_order) AS first_wager, max(action_order) AS last_wager
FROM order_hand_events
WHERE verb IN ('calls', 'bets', 'raises')
GROUP BY ALL

-- How often each player makes a continuation bet, and folds to one.
-- uses: order_hand_events, cbet_chances
WITH later AS (
    SELECT e.*,
        min(e.action_order) FILTER (e.verb = 'raises')
            OVER (PARTITION BY tourn_id, hand_id) AS first_raise
    FROM cbet_chances c
    JOIN order_hand_events e USING (tourn_id, hand_id)
    WHERE c.verb = 'bets' AND e.street = 'flop' AND e.action_order > c.action_order
    QUALIFY e.player <> c.player
        AND row_number() OVER (PARTITION BY tourn_id, hand_id, e.player ORDER BY e.action_order) = 1
), moments AS (
    SELECT player, verb, true AS own FROM cbet_chances
    UNION ALL
    SELECT player, verb, false
    FROM later
    WHERE verb IN ('folds', 'calls', 'raises') AND coalesce(action_order <= first_raise, true)
)
SELECT player, count(*) FILTER (own) AS chances, count(*) FILTER (verb = 'bets') AS cbets,
    count(*) FILTER (NOT own) AS faced, count(*) FILTER (verb = 'folds') AS folded,
    cbets / nullif(chances, 0) AS cbet_rate, folded / nullif(faced, 0) AS fold_rate
FROM moments
GROUP BY player

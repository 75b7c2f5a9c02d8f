-- What each player won or lost in each settled hand, in chips and in big blinds.
-- uses: kept_rows, first_rows, replay_bet_amounts, pot_reconciliation
WITH settled AS (
    SELECT tourn_id, hand_id, blinds[2] AS big_blind
    FROM pot_reconciliation
    JOIN first_rows USING (tourn_id, hand_id)
    WHERE status = 'ok' AND blinds[2] > 0
), payments AS (
    SELECT tourn_id, hand_id, player, sum(added_value) AS paid FROM replay_bet_amounts GROUP BY ALL
)
SELECT tourn_id, hand_id, player,
    coalesce(paid, 0) AS invested,
    coalesce(balance, 0) + coalesce(uncalled_returned, 0) - invested AS net_chips,
    net_chips / big_blind AS net_bb,
    start_stack / big_blind AS stack_bb
FROM kept_rows
JOIN settled USING (tourn_id, hand_id)
LEFT JOIN payments USING (tourn_id, hand_id, player)

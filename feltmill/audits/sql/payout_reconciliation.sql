-- Whether each hand's side pots and takings add up to the reported pot.
-- uses: kept_rows, first_rows
WITH takings AS (
    SELECT tourn_id, hand_id, (count(*) FILTER (hand_result LIKE 'won%'))::int AS winners,
        coalesce(sum(balance), 0) AS paid_out
    FROM kept_rows
    GROUP BY ALL
)
SELECT tourn_id, hand_id, total_pot_log, len(pot_breakdown)::int AS pots,
    coalesce(list_sum(pot_breakdown), 0) AS breakdown_sum, winners, paid_out,
    abs(breakdown_sum - total_pot_log) < 0.005 AS breakdown_ok,
    abs(paid_out + coalesce(rake, 0) - total_pot_log) < 0.005 AS payout_ok
FROM first_rows
JOIN takings USING (tourn_id, hand_id)

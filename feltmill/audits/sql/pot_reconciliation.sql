-- Each hand's replayed pot against the reported one.
-- uses: kept_rows, first_rows, replay_bet_amounts
WITH replayed AS (
    SELECT tourn_id, hand_id, sum(added_value) AS pot, count(*) > count(added_value) AS has_gap
    FROM replay_bet_amounts
    GROUP BY ALL
), given_back AS (
    SELECT tourn_id, hand_id, coalesce(sum(uncalled_returned), 0) AS returned
    FROM kept_rows
    GROUP BY ALL
)
SELECT tourn_id, hand_id, coalesce(pot, 0) AS replayed_pot, returned, total_pot_log,
    replayed_pot - returned - total_pot_log AS difference,
    CASE
        WHEN total_pot_log IS NULL OR has_gap THEN 'unknown'
        WHEN abs(difference) < 0.005 THEN 'ok'
        ELSE 'mismatch'
    END AS status
FROM first_rows
JOIN given_back USING (tourn_id, hand_id)
LEFT JOIN replayed USING (tourn_id, hand_id)

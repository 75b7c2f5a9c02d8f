-- owner_results with the start of the sitting that each hand belongs to.
-- uses: owner_results
SELECT *,
    max(hand_time_cet) FILTER (coalesce(pause > INTERVAL 30 MINUTE, true))
        OVER (PARTITION BY owner_name ORDER BY hand_time_cet) AS session_start
FROM (
    SELECT *,
        hand_time_cet - lag(hand_time_cet) OVER (PARTITION BY owner_name ORDER BY hand_time_cet)
            AS pause
    FROM owner_results
)

-- Each owner's looseness and win rate in every position, from early seats to the big blind.
-- uses: kept_rows, player_hand_net
WITH tables AS (
    SELECT tourn_id, hand_id, min(seat) FILTER (seat_position = 'button') AS button,
        list(DISTINCT seat) AS occupied
    FROM kept_rows
    GROUP BY tourn_id, hand_id
), placed AS (
    SELECT *, len(list_filter(occupied, lambda s: (button - s + 10) % 10 < (button - seat + 10) % 10)) AS behind
    FROM kept_rows
    JOIN player_hand_net USING (tourn_id, hand_id, player)
    JOIN tables USING (tourn_id, hand_id)
    WHERE player = owner_name
)
SELECT owner_name,
    CASE
        WHEN seat_position IS NOT NULL THEN seat_position
        WHEN button IS NULL THEN 'unknown'
        WHEN behind = 1 THEN 'cutoff'
        WHEN behind = 2 THEN 'hijack'
        ELSE 'early'
    END AS position,
    count(*) AS hands,
    avg(list_has_any(preflop_verbs, ['calls', 'bets', 'raises'])::int) AS vpip_rate,
    avg(list_contains(preflop_verbs, 'raises')::int) AS pfr_rate,
    100 * avg(net_bb) AS bb_per_100
FROM placed
GROUP BY 1, 2

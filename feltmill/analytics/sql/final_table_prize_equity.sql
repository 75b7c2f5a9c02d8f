-- uses: kept_rows
-- Every order in which a final table's paid places can fall, one place at a time.
WITH RECURSIVE finishes AS (
    SELECT tourn_id, hand_id, player, seat, start_stack,
        max(final_rank) OVER entry AS place, coalesce(max(prize) OVER entry, 0) AS prize
    FROM kept_rows
    WINDOW entry AS (PARTITION BY tourn_id, player)
), hands AS (
    SELECT tourn_id, hand_id, count(*) AS n, sum(start_stack) AS chips, max(place) FILTER (prize <> 0) AS paid
    FROM finishes
    GROUP BY ALL
    HAVING n >= 2 AND count(DISTINCT seat) = n AND count(*) FILTER (start_stack > 0) = n
        AND count(DISTINCT place) = n AND min(place) = 1 AND max(place) = n
), seats AS MATERIALIZED (
    SELECT * FROM finishes JOIN hands USING (tourn_id, hand_id)
), orders (tourn_id, hand_id, placed, chips_left, chance) AS (
    SELECT tourn_id, hand_id, []::VARCHAR[], chips, 1::DOUBLE FROM hands
    UNION ALL
    SELECT tourn_id, hand_id, list_append(placed, player), chips_left - start_stack, chance * start_stack / chips_left
    FROM orders JOIN seats USING (tourn_id, hand_id)
    WHERE NOT list_contains(placed, player) AND len(placed) < paid
), worth AS (
    SELECT tourn_id, hand_id, placed[-1] AS player, sum(chance * prize) AS prize_equity
    FROM orders JOIN seats USING (tourn_id, hand_id)
    WHERE place = len(placed)
    GROUP BY 1, 2, 3
)
SELECT tourn_id, hand_id, player, n::INTEGER AS players_left, start_stack / chips AS chip_share,
    coalesce(prize_equity, 0) AS prize_equity, place, prize
FROM seats LEFT JOIN worth USING (tourn_id, hand_id, player)

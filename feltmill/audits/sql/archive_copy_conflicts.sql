-- The hands that several converted files hold, and where the copies disagree.
-- uses: usable_rows
WITH hands AS (
    SELECT tourn_id, hand_id, count(DISTINCT source_file) AS files,
        count(DISTINCT owner_name) AS owners, min(source_file) AS first_file
    FROM usable_rows
    GROUP BY ALL
    HAVING files > 1
), seats AS (
    SELECT tourn_id, hand_id, player, count(DISTINCT source_file) AS present,
        count(DISTINCT (preflop_actions, flop_actions, turn_actions, river_actions)) AS plays,
        count(DISTINCT (hand_result, balance, total_pot_log)) AS outcomes
    FROM usable_rows
    GROUP BY ALL
)
SELECT tourn_id, hand_id, files, owners, first_file, count(*) AS players,
    count(*) FILTER (present < files) AS players_missing,
    count(*) FILTER (plays > 1) AS action_conflicts,
    count(*) FILTER (outcomes > 1) AS outcome_conflicts
FROM hands
JOIN seats USING (tourn_id, hand_id)
GROUP BY tourn_id, hand_id, files, owners, first_file

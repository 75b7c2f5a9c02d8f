-- The rows, owners and tournaments of each table that the modelling job writes.
-- uses: fact_player_action, dim_tournament, dim_hand, dim_final_rank
SELECT 'fact_player_action' AS table_name, count(*) AS row_count,
    count(DISTINCT owner_name) AS owners, count(DISTINCT tourn_id) AS tournaments
FROM fact_player_action
UNION ALL
SELECT 'dim_tournament', count(*), count(DISTINCT owner_name), count(DISTINCT tourn_id)
FROM dim_tournament
UNION ALL
SELECT 'dim_hand', count(*), count(DISTINCT owner_name), count(DISTINCT tourn_id)
FROM dim_hand
UNION ALL
SELECT 'dim_final_rank', count(*), count(DISTINCT owner_name), count(DISTINCT tourn_id)
FROM dim_final_rank
UNION ALL
SELECT 'rejected_rows', count(*), count(DISTINCT owner_name), count(DISTINCT tourn_id)
FROM player_hands
WHERE NOT (regexp_full_match(tourn_id, '[0-9]{1,18}') AND regexp_full_match(hand_id, '[0-9]{1,18}'))

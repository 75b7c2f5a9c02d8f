-- The size of each month of the compacted archive.
-- uses: both_loads
WITH written AS (
    SELECT *, count(*) OVER (PARTITION BY owner_name, tourn_id, hand_id, player) AS copies
    FROM both_loads
    QUALIFY row_number() OVER (
        PARTITION BY owner_name, tourn_id, hand_id, player
        ORDER BY load_no, source_file, source_row) = 1
)
SELECT strftime(hand_time_cet, '%Y-%m') AS play_month, count(*) AS rows_written,
    count(DISTINCT (owner_name, tourn_id, hand_id)) AS hands,
    count(DISTINCT source_file) AS source_files, sum(copies - 1)::bigint AS copies_dropped
FROM written
GROUP BY play_month

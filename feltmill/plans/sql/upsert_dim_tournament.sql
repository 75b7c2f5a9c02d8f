-- The tournament dimension over both loads, and how each row differs from the stored one.
-- uses: both_loads, dim_tournament
WITH rebuilt AS (
    SELECT owner_name, tourn_id,
        min(hand_time_cet) AS first_hand_time_cet,
        min(hand_time_local) AS first_hand_time_local,
        first(hand_timezone ORDER BY hand_time_cet, load_no, source_file, source_row)
            FILTER (hand_timezone IS NOT NULL) AS tourn_timezone,
        first(modality ORDER BY hand_time_cet, load_no, source_file, source_row) AS modality,
        first(buy_in ORDER BY hand_time_cet, load_no, source_file, source_row) AS buy_in
    FROM both_loads
    GROUP BY owner_name, tourn_id
)
SELECT rebuilt.*,
    CASE
        WHEN kept.owner_name IS NULL THEN 'inserted'
        WHEN kept IS DISTINCT FROM rebuilt THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM rebuilt
LEFT JOIN dim_tournament kept USING (owner_name, tourn_id)

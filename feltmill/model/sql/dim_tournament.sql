-- The tournament dimension.
-- uses: usable_rows
SELECT owner_name, tourn_id,
    min(hand_time_cet) AS first_hand_time_cet,
    min(hand_time_local) AS first_hand_time_local,
    first(hand_timezone ORDER BY hand_time_cet, source_file, source_row)
        FILTER (hand_timezone IS NOT NULL) AS tourn_timezone,
    first(modality ORDER BY hand_time_cet, source_file, source_row) AS modality,
    first(buy_in ORDER BY hand_time_cet, source_file, source_row) AS buy_in
FROM usable_rows
GROUP BY owner_name, tourn_id

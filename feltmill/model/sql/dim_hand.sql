-- The hand dimension.
-- uses: usable_rows, level_numbers
SELECT owner_name, tourn_id, hand_id, hand_time_cet, hand_time_local, hand_timezone, table_size,
    playing, level_number, ante, blinds[1] AS small_blind, blinds[2] AS big_blind
FROM usable_rows
LEFT JOIN level_numbers USING (level_label)
QUALIFY row_number() OVER (
    PARTITION BY owner_name, tourn_id, hand_id ORDER BY source_file, source_row) = 1

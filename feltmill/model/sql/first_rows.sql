-- The kept row that speaks for each hand.
-- uses: kept_rows
SELECT *, count(*) OVER (PARTITION BY tourn_id, hand_id) AS seated
FROM kept_rows
QUALIFY row_number() OVER (PARTITION BY tourn_id, hand_id ORDER BY source_file, source_row) = 1

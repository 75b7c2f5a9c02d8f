-- The first usable row of each hand and player, with its preflop verbs.
-- uses: usable_rows
SELECT *,
    count(*) OVER (PARTITION BY tourn_id, hand_id, player) AS copies,
    list_transform(preflop_actions, lambda pair: pair[1]) AS preflop_verbs
FROM usable_rows
QUALIFY row_number() OVER (PARTITION BY tourn_id, hand_id, player ORDER BY source_file, source_row) = 1

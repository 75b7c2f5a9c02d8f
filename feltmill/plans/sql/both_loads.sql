-- The usable rows of the archive (load 0) and of the new sessions (load 1).
SELECT * REPLACE (try_cast(tourn_id AS bigint) AS tourn_id, try_cast(hand_id AS bigint) AS hand_id)
FROM (SELECT *, 0 AS load_no FROM player_hands UNION ALL SELECT *, 1 FROM new_player_hands)
WHERE regexp_full_match(tourn_id, '[0-9]{1,18}') AND regexp_full_match(hand_id, '[0-9]{1,18}')

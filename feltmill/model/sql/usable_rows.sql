-- The converted rows whose ids are numbers.
SELECT * REPLACE (try_cast(tourn_id AS bigint) AS tourn_id, try_cast(hand_id AS bigint) AS hand_id)
FROM player_hands
WHERE regexp_full_match(tourn_id, '[0-9]{1,18}') AND regexp_full_match(hand_id, '[0-9]{1,18}')

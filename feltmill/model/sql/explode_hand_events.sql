-- Every post and action as a row of its own, with the amount as logged.
-- uses: kept_rows
SELECT tourn_id, hand_id, player, 'preflop' AS street, 0 AS action_index,
    'posts ante' AS verb, posted_ante AS amount
FROM kept_rows
WHERE posted_ante IS NOT NULL
UNION ALL
SELECT tourn_id, hand_id, player, 'preflop', 0,
    CASE
        WHEN seat_position = 'big blind' THEN 'posts big blind'
        WHEN seat_position IN ('small blind', 'button') THEN 'posts small blind'
        WHEN posted_blind = blinds[2] THEN 'posts big blind'
        ELSE 'posts small blind'
    END,
    posted_blind
FROM kept_rows
WHERE posted_blind IS NOT NULL
UNION ALL
SELECT tourn_id, hand_id, player, street, place::int, pair[1], try_cast(pair[2] AS double)
FROM (
    SELECT tourn_id, hand_id, player,
        unnest(['preflop', 'flop', 'turn', 'river']) AS street,
        unnest([preflop_actions, flop_actions, turn_actions, river_actions]) AS pairs
    FROM kept_rows
), unnest(list_filter(pairs, lambda p: p[1] <> '')) WITH ORDINALITY AS listed(pair, place)

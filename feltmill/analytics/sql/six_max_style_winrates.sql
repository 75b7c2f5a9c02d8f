-- Which frequencies go with the best win rates at six-seat no-limit tables.
-- uses: kept_rows, first_rows, player_hand_net, cbet_chances
WITH six_max AS (
    SELECT tourn_id, hand_id
    FROM first_rows
    WHERE table_size = 6 AND contains(modality, 'Hold''em No Limit')
), regulars AS (
    SELECT count(*) AS played, sum(net_bb) AS won,
        count(*) FILTER (list_has_any(preflop_verbs, ['calls', 'bets', 'raises'])) AS entered,
        count(*) FILTER (list_contains(preflop_verbs, 'raises')) AS raised,
        nullif(count(verb), 0) AS chances, count(*) FILTER (verb = 'bets') AS cbets
    FROM player_hand_net
    JOIN six_max USING (tourn_id, hand_id)
    JOIN kept_rows USING (tourn_id, hand_id, player)
    LEFT JOIN cbet_chances USING (tourn_id, hand_id, player)
    GROUP BY player
    HAVING played >= 10
), measured AS (
    SELECT played, won, unnest(['vpip', 'pfr', 'cbet']) AS measure,
        unnest([10 * entered // played, 10 * raised // played, 10 * cbets // chances]) AS tenths
    FROM regulars
)
SELECT measure, least(tenths, 9)::int AS band, count(*) AS players, sum(played)::bigint AS hands,
    100 * sum(won) / hands AS bb_per_100
FROM measured
WHERE tenths IS NOT NULL
GROUP BY measure, band

-- How the owners' play changes with the hour on their clock and the time already played.
-- uses: session_hands, kept_rows
SELECT coalesce(hour(h.hand_time_local), -1)::int AS local_hour,
    (date_sub('minute', session_start, h.hand_time_cet) // 30)::int AS half_hours_played,
    count(DISTINCT h.owner_name) AS owners, count(*) AS hands,
    avg(list_has_any(preflop_verbs, ['calls', 'bets', 'raises'])::int) AS vpip_rate,
    100 * avg(net_bb) AS bb_per_100
FROM session_hands h
JOIN kept_rows k ON k.tourn_id = h.tourn_id AND k.hand_id = h.hand_id AND k.player = h.owner_name
WHERE net_bb IS NOT NULL
GROUP BY local_hour, half_hours_played

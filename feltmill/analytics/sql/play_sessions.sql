-- Each owner's sittings, across tournaments played at the same time.
-- uses: session_hands
SELECT owner_name, session_start, max(hand_time_cet) AS session_end, count(*) AS hands,
    count(DISTINCT tourn_id) AS tournaments,
    date_sub('second', session_start, session_end) AS duration_seconds
FROM session_hands
GROUP BY owner_name, session_start

-- The periods in which each owner's clock kept one offset.
-- uses: dim_hand
WITH clocks AS (
    SELECT owner_name, hand_time_cet, hand_timezone,
        date_sub('minute', hand_time_cet, hand_time_local) AS offset_minutes,
        row_number() OVER (PARTITION BY owner_name ORDER BY hand_time_cet, tourn_id, hand_id) AS place
    FROM dim_hand
    WHERE hand_time_local IS NOT NULL
), islands AS (
    SELECT *,
        place - row_number() OVER (
            PARTITION BY owner_name, offset_minutes, hand_timezone ORDER BY place) AS island
    FROM clocks
)
SELECT owner_name, row_number() OVER periods AS period_no, offset_minutes, hand_timezone,
    min(hand_time_cet) AS valid_from, lead(min(hand_time_cet)) OVER periods AS valid_to,
    count(*) AS hands
FROM islands
GROUP BY owner_name, offset_minutes, hand_timezone, island
WINDOW periods AS (PARTITION BY owner_name ORDER BY min(place))

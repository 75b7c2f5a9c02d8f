-- What the owner could have known about each opponent at each hand.
-- uses: usable_rows
WITH seen AS (
    SELECT owner_name, tourn_id, hand_id, player, hand_time_cet,
        list_transform(preflop_actions, lambda pair: pair[1]) AS verbs
    FROM usable_rows
    WHERE player <> owner_name
    QUALIFY row_number() OVER (
        PARTITION BY owner_name, tourn_id, hand_id, player ORDER BY source_file, source_row) = 1
)
SELECT owner_name, tourn_id, hand_id, player, count(*) OVER history AS hands_before,
    avg(list_has_any(verbs, ['calls', 'bets', 'raises'])::int) OVER history AS vpip_before,
    avg(list_contains(verbs, 'raises')::int) OVER history AS pfr_before,
    max(hand_time_cet) OVER history AS last_met_at
FROM seen
WINDOW history AS (
    PARTITION BY owner_name, player ORDER BY hand_time_cet
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)

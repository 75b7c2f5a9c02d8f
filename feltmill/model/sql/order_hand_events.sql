-- Each hand's events in order of play, with the two seats that the order hangs on.
-- uses: kept_rows, explode_hand_events
WITH anchors AS (
    SELECT tourn_id, hand_id,
        coalesce(min(seat) FILTER (seat_position = 'big blind'), 0) AS big_blind_seat,
        coalesce(min(seat) FILTER (seat_position = 'button'), big_blind_seat) AS button_seat
    FROM kept_rows
    GROUP BY tourn_id, hand_id
)
SELECT tourn_id, hand_id,
    (row_number() OVER (
        PARTITION BY tourn_id, hand_id
        ORDER BY
            list_position(['preflop', 'flop', 'turn', 'river'], street),
            action_index,
            list_position(['posts ante', 'posts small blind', 'posts big blind'], verb),
            CASE
                WHEN action_index = 0 THEN seat
                WHEN street = 'preflop' THEN (seat - big_blind_seat + 19) % 10
                ELSE (seat - button_seat + 19) % 10
            END,
            player
    ))::int AS action_order,
    street, action_index, verb, player, seat, big_blind_seat, button_seat
FROM explode_hand_events
JOIN kept_rows USING (tourn_id, hand_id, player)
JOIN anchors USING (tourn_id, hand_id)

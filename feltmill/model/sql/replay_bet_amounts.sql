-- Steps through all hands one event at a time, carrying the level and every player's commitment.
-- uses: kept_rows, explode_hand_events, order_hand_events
WITH RECURSIVE events AS (
    SELECT tourn_id, hand_id, action_order, street, player, verb, amount, start_stack, posted_ante
    FROM order_hand_events
    JOIN explode_hand_events USING (tourn_id, hand_id, player, street, action_index, verb)
    JOIN kept_rows USING (tourn_id, hand_id, player)
), steps AS (
    SELECT DISTINCT tourn_id, hand_id, 0 AS action_order, '' AS street, 0::double AS level,
        []::struct(player varchar, chips double)[] AS commitments,
        0::double AS held, 0::double AS committed
    FROM events
    UNION ALL
    SELECT tourn_id, hand_id, action_order, street, greatest(level, committed),
        list_prepend({'player': player, 'chips': committed}, commitments), held, committed
    FROM (
        SELECT *,
            CASE
                WHEN amount IS NULL THEN held
                WHEN verb IN ('posts small blind', 'posts big blind', 'calls') THEN held + amount
                WHEN verb IN ('bets', 'raises') THEN level + amount
                ELSE held
            END AS committed
        FROM (
            SELECT *, coalesce(list_filter(commitments, lambda c: c.player = player)[1].chips, 0) AS held
            FROM (
                SELECT e.*,
                    if(e.street = s.street, s.level, 0) AS level,
                    if(e.street = s.street, s.commitments, []) AS commitments
                FROM steps s
                JOIN events e ON e.tourn_id = s.tourn_id AND e.hand_id = s.hand_id
                    AND e.action_order = s.action_order + 1
            )
        )
    )
), priced AS (
    SELECT events.*, committed,
        CASE
            WHEN verb = 'posts ante' THEN amount
            WHEN amount IS NULL AND verb IN ('calls', 'bets', 'raises') THEN NULL
            ELSE committed - held
        END AS added_value
    FROM events
    JOIN steps USING (tourn_id, hand_id, action_order)
)
SELECT tourn_id, hand_id, action_order, street, player, verb, added_value,
    0 * added_value + committed + if(street = 'preflop', coalesce(posted_ante, 0), 0) AS total_value,
    0 * added_value
        + sum(added_value) OVER (PARTITION BY tourn_id, hand_id ORDER BY action_order) AS total_pot,
    0 * added_value + start_stack
        - sum(added_value) OVER (PARTITION BY tourn_id, hand_id, player ORDER BY action_order)
        AS stack_after
FROM priced

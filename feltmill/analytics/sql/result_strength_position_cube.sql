-- The owners' hands by result, strength of holding and position, with all subtotals.
-- uses: fact_player_action
WITH last_events AS (
    SELECT hand_result AS result, coalesce(owner_combination, 'unknown') AS holding,
        coalesce(seat_position, 'other') AS place, balance
    FROM fact_player_action
    WHERE player = owner_name
    QUALIFY action_order = max(action_order) OVER (PARTITION BY tourn_id, hand_id, player)
)
SELECT coalesce(result, 'all') AS hand_result, coalesce(holding, 'all') AS combination,
    coalesce(place, 'all') AS seat_position, count(*) AS hands,
    count(*) FILTER (result LIKE 'won%') AS wins, wins / hands AS win_rate,
    coalesce(sum(balance), 0) AS collected
FROM last_events
GROUP BY CUBE (result, holding, place)

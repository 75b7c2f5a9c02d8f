-- How many shared hands someone with another copy could single out by board and bets.
-- uses: fact_player_action
WITH sequences AS (
    SELECT last(street ORDER BY action_order) AS last_street,
        list((street, verb, added_value, board_c1, board_c2, board_c3, board_c4, board_c5)
            ORDER BY action_order) AS fingerprint
    FROM fact_player_action
    GROUP BY tourn_id, hand_id
)
SELECT last_street, count(*) AS hands, count(DISTINCT fingerprint) AS fingerprints,
    count(*) FILTER (crowd = 1) AS unique_hands, count(*) FILTER (crowd < 5) AS rare_hands,
    max(crowd) AS largest_crowd, unique_hands / hands AS unique_share
FROM (SELECT *, count(*) OVER (PARTITION BY fingerprint) AS crowd FROM sequences)
GROUP BY last_street

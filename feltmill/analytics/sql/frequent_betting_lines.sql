-- The twenty most common sequences of actions on each street.
-- uses: fact_player_action
WITH lines AS (
    SELECT tourn_id, hand_id, street, string_agg(verb, ' ' ORDER BY action_order) AS betting_line
    FROM fact_player_action
    WHERE verb IN ('folds', 'checks', 'calls', 'bets', 'raises')
    GROUP BY tourn_id, hand_id, street
), showdowns AS (
    SELECT DISTINCT tourn_id, hand_id, true AS shown
    FROM fact_player_action
    WHERE hand_result LIKE '%at showdown'
)
SELECT street,
    (row_number() OVER (PARTITION BY street ORDER BY count(*) DESC, betting_line))::int AS line_rank,
    betting_line, count(*) AS hands,
    count(*) / sum(count(*)) OVER (PARTITION BY street) AS street_share,
    count(shown) AS showdown_hands
FROM lines
LEFT JOIN showdowns USING (tourn_id, hand_id)
GROUP BY street, betting_line
QUALIFY line_rank <= 20

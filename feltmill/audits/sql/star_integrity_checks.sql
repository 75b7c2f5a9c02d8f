-- Violations of the star schema's invariants and keys.
-- uses: fact_player_action, dim_tournament, dim_hand, dim_final_rank
WITH verdicts AS (
    SELECT
        unnest(['missing_amount', 'negative_added', 'total_below_added', 'passive_adds',
            'negative_stack', 'no_dim_hand', 'no_dim_tournament', 'no_dim_final_rank']) AS rule_name,
        unnest([
            added_value IS NULL,
            added_value < 0,
            total_value < added_value,
            verb IN ('folds', 'checks') AND added_value <> 0,
            stack_after < 0,
            1 <> (SELECT count(*) FROM dim_hand d
                WHERE d.owner_name = f.owner_name AND d.tourn_id = f.tourn_id AND d.hand_id = f.hand_id),
            1 <> (SELECT count(*) FROM dim_tournament d
                WHERE d.owner_name = f.owner_name AND d.tourn_id = f.tourn_id),
            1 <> (SELECT count(*) FROM dim_final_rank d
                WHERE d.owner_name = f.owner_name AND d.tourn_id = f.tourn_id AND d.player = f.player)
        ]) AS fails
    FROM fact_player_action f
    UNION ALL
    SELECT 'order_gap', list(action_order ORDER BY action_order) <> generate_series(1, count(*))
    FROM fact_player_action
    GROUP BY tourn_id, hand_id
    UNION ALL
    SELECT 'hand_without_events', NOT EXISTS (
        SELECT 1 FROM fact_player_action f
        WHERE d.owner_name = f.owner_name AND d.tourn_id = f.tourn_id AND d.hand_id = f.hand_id)
    FROM dim_hand d
)
SELECT rule_name, count(*) AS checked, count(*) FILTER (fails) AS violations
FROM verdicts
GROUP BY rule_name

-- How tournament winners and others act, by buy-in and table size.
-- uses: fact_player_action, dim_tournament, dim_hand, dim_final_rank
WITH decisions AS (
    SELECT buy_in, table_size, street, verb, added_value, big_blind,
        CASE WHEN final_rank < 0 THEN 'unknown' WHEN final_rank = 1 THEN 'winner' ELSE 'out' END
            AS finish
    FROM fact_player_action
    JOIN dim_tournament USING (owner_name, tourn_id)
    JOIN dim_hand USING (owner_name, tourn_id, hand_id)
    JOIN dim_final_rank USING (owner_name, tourn_id, player)
    WHERE verb IN ('folds', 'checks', 'calls', 'bets', 'raises')
)
SELECT buy_in, table_size, finish, street, verb, count(*) AS actions,
    count(*) / sum(count(*)) OVER (PARTITION BY buy_in, table_size, finish, street) AS verb_share,
    avg(added_value / big_blind) FILTER (big_blind > 0) AS mean_added_bb
FROM decisions
GROUP BY buy_in, table_size, finish, street, verb

-- How often each player reaches and wins showdowns, and their aggression after the flop.
-- uses: kept_rows
WITH flops AS (
    SELECT player, hand_result, flop_actions || turn_actions || river_actions AS pairs
    FROM kept_rows
    WHERE len(board_flop) > 0 AND NOT list_contains(preflop_verbs, 'folds')
)
SELECT player, count(*) AS flops_seen,
    count(*) FILTER (hand_result LIKE 'won%') AS pots_won,
    count(*) FILTER (hand_result LIKE '%at showdown') AS showdowns,
    count(*) FILTER (hand_result LIKE 'won%at showdown') AS showdowns_won,
    sum(len(list_filter(pairs, lambda p: p[1] IN ('bets', 'raises'))))::bigint AS aggressive_actions,
    sum(len(list_filter(pairs, lambda p: p[1] = 'calls')))::bigint AS call_actions,
    showdowns / flops_seen AS showdown_rate,
    showdowns_won / nullif(showdowns, 0) AS showdown_win_rate,
    aggressive_actions / nullif(call_actions, 0) AS aggression_factor
FROM flops
GROUP BY player

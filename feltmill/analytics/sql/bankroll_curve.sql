-- Each owner's running profit, drawdown and streak without a prize.
-- uses: tournament_profit, dim_tournament
WITH curve AS (
    SELECT owner_name, currency, tourn_id, prize, profit, row_number() OVER history AS tourn_no,
        round(sum(profit) OVER history, 2) AS running_profit,
        count(*) FILTER (prize > 0) OVER history AS cashes
    FROM tournament_profit
    JOIN dim_tournament USING (owner_name, tourn_id)
    WHERE currency IS NOT NULL
    WINDOW history AS (PARTITION BY owner_name, currency ORDER BY first_hand_time_cet, tourn_id)
)
SELECT owner_name, currency, tourn_id, tourn_no, profit, running_profit,
    greatest(max(running_profit) OVER (PARTITION BY owner_name, currency ORDER BY tourn_no), 0) AS peak,
    round(peak - running_profit, 2) AS drawdown,
    count(*) FILTER (prize <= 0)
        OVER (PARTITION BY owner_name, currency, cashes ORDER BY tourn_no) AS dry_streak
FROM curve

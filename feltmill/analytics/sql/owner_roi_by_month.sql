-- Each owner's return on investment per currency, by month and in total.
-- uses: tournament_profit, dim_tournament
WITH dated AS (
    SELECT p.*, strftime(first_hand_time_cet, '%Y-%m') AS began
    FROM tournament_profit p
    JOIN dim_tournament USING (owner_name, tourn_id)
    WHERE currency IS NOT NULL
)
SELECT owner_name, currency, coalesce(began, 'all') AS play_month, count(*) AS tournaments,
    count(*) FILTER (final_rank = -1) AS unfinished, count(*) FILTER (prize > 0) AS cashes,
    count(*) FILTER (final_rank = 1) AS wins,
    round(sum(cost), 2) AS cost, round(sum(profit), 2) AS profit,
    round(sum(profit), 2) / nullif(round(sum(cost), 2), 0) AS roi
FROM dated
GROUP BY owner_name, currency, ROLLUP (began)

-- Each owner's win rate by the number of tournaments running at once.
-- uses: owner_results
WITH spans AS (
    SELECT owner_name, min(hand_time_cet) AS opened, max(hand_time_cet) AS closed
    FROM owner_results
    GROUP BY owner_name, tourn_id
), counted AS (
    SELECT owner_name, net_bb, count(*) AS open_tournaments
    FROM owner_results
    JOIN spans USING (owner_name)
    WHERE hand_time_cet BETWEEN opened AND closed
    GROUP BY owner_name, tourn_id, hand_id, net_bb
)
SELECT owner_name, open_tournaments, count(*) AS hands, count(net_bb) AS settled_hands,
    100 * avg(net_bb) AS bb_per_100
FROM counted
GROUP BY ALL

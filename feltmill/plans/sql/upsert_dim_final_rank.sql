-- The final-rank dimension over both loads, and how each row differs from the stored one.
-- uses: both_loads, dim_final_rank
WITH rebuilt AS (
    SELECT owner_name, tourn_id, player, max(final_rank) AS final_rank, max(prize) AS prize
    FROM both_loads
    GROUP BY ALL
)
SELECT rebuilt.*,
    CASE
        WHEN kept.owner_name IS NULL THEN 'inserted'
        WHEN kept IS DISTINCT FROM rebuilt THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM rebuilt
LEFT JOIN dim_final_rank kept USING (owner_name, tourn_id, player)

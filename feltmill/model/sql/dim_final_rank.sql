-- The final-rank dimension.
-- uses: usable_rows
SELECT owner_name, tourn_id, player, max(final_rank) AS final_rank, max(prize) AS prize
FROM usable_rows
GROUP BY ALL

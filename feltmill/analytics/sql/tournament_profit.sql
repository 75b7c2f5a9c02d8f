-- What each tournament cost its owner and paid in prizes and bounties.
-- uses: usable_rows, dim_tournament, dim_final_rank
WITH priced AS (
    SELECT owner_name, tourn_id, string_split(buy_in, '+') AS terms,
        list_distinct(list_transform(terms, lambda t: regexp_replace(t, '[0-9]+(\.[0-9]+)?$', '#')))
            AS shapes,
        CASE
            WHEN buy_in = 'Freeroll' THEN '$'
            WHEN shapes = ['#'] THEN 'play'
            WHEN shapes IN (['$#'], ['€#'], ['£#']) THEN buy_in[1]
        END AS currency,
        CASE WHEN currency IS NOT NULL THEN coalesce(list_sum(
            list_transform(terms, lambda t: try_cast(ltrim(t, '$€£') AS decimal(18, 6)))), 0)
        END AS price
    FROM dim_tournament
), hunts AS (
    SELECT owner_name, tourn_id, sum(bounty_won::decimal(18, 6)) AS hunted
    FROM (
        SELECT * FROM usable_rows
        WHERE player = owner_name
        QUALIFY row_number() OVER (
            PARTITION BY owner_name, tourn_id, hand_id ORDER BY source_file, source_row) = 1
    )
    GROUP BY ALL
), finishes AS (
    SELECT owner_name, tourn_id, final_rank AS place, prize::decimal(18, 6) AS paid
    FROM dim_final_rank
    WHERE player = owner_name
)
SELECT owner_name, tourn_id, currency, round(price, 2)::double AS cost,
    coalesce(place, -1) AS final_rank, round(coalesce(paid, 0), 2)::double AS prize,
    round(coalesce(hunted, 0), 2)::double AS bounties,
    round(coalesce(paid, 0) + coalesce(hunted, 0) - price, 2)::double AS profit
FROM priced
LEFT JOIN hunts USING (owner_name, tourn_id)
LEFT JOIN finishes USING (owner_name, tourn_id)

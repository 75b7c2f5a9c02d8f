-- The number of every level label that has one.
WITH labels AS (
    SELECT DISTINCT level_label FROM player_hands
), symbols AS (
    SELECT level_label, place, [1, 5, 10, 50, 100, 500, 1000][strpos('IVXLCDM', symbol)] AS worth
    FROM labels, unnest(string_split(upper(level_label), '')) WITH ORDINALITY AS written(symbol, place)
    WHERE regexp_full_match(level_label, '[IVXLCDMivxlcdm]+')
), terms AS (
    SELECT level_label,
        if(worth < max(worth) OVER (PARTITION BY level_label ORDER BY place DESC), -worth, worth) AS term
    FROM symbols
)
SELECT level_label, sum(term)::int AS level_number FROM terms GROUP BY ALL HAVING sum(term) > 0
UNION ALL
SELECT level_label, try_cast(level_label AS int)
FROM labels
WHERE regexp_full_match(level_label, '[0-9]{1,9}')

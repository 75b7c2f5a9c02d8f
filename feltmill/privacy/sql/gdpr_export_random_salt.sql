-- Pseudonyms change nobody's volume of play, so the plain fact table gives the same profiles.
-- uses: fact_player_action
WITH profiles AS (
    SELECT player IN (SELECT owner_name FROM fact_player_action) AS is_owner,
        count(DISTINCT tourn_id) AS tournaments, count(DISTINCT (tourn_id, hand_id)) AS hands,
        count(*) AS actions
    FROM fact_player_action
    GROUP BY player
)
SELECT is_owner, tournaments, hands, count(*) AS players, sum(actions)::bigint AS events
FROM profiles
GROUP BY ALL

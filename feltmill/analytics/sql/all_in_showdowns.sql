-- Both players of every two-player all-in before the river, with the cards that decide the equity.
-- uses: kept_rows, first_rows, replay_bet_amounts, player_hand_net
WITH rivals AS (
    SELECT tourn_id, hand_id, player, revealed_cards, coalesce(balance, 0) AS takings,
        ante_all_in OR preflop_all_in OR flop_all_in OR turn_all_in OR river_all_in AS all_in
    FROM kept_rows
    JOIN player_hand_net USING (tourn_id, hand_id, player)
    WHERE hand_result LIKE '%at showdown'
    QUALIFY count(*) OVER (PARTITION BY tourn_id, hand_id) = 2
), last_chips AS (
    SELECT tourn_id, hand_id, arg_max(street, action_order) AS street
    FROM replay_bet_amounts
    WHERE added_value > 0
    GROUP BY tourn_id, hand_id
)
SELECT tourn_id, hand_id, a.player, street, a.takings / nullif(a.takings + b.takings, 0) AS won_share,
    (a.takings + b.takings) / blinds[2] AS pot_bb,
    a.revealed_cards AS own_cards, b.revealed_cards AS other_cards,
    CASE street WHEN 'flop' THEN board_flop WHEN 'turn' THEN board_turn ELSE [] END AS board
FROM rivals a
JOIN rivals b USING (tourn_id, hand_id)
JOIN last_chips USING (tourn_id, hand_id)
JOIN first_rows USING (tourn_id, hand_id)
WHERE a.player <> b.player AND (a.all_in OR b.all_in) AND street <> 'river'
    AND list_unique(list_filter(
        a.revealed_cards || b.revealed_cards || board_river,
        lambda card: regexp_full_match(card, '[2-9TJQKA][shdc]'))) = 9

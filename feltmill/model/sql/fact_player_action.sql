-- The event fact table.
-- uses: kept_rows, order_hand_events, replay_bet_amounts, rated_streets
SELECT owner_name, tourn_id, hand_id, street, player, seat, seat_position, stack_after,
    posted_ante, posted_blind, verb, action_index, action_order, added_value, total_value, total_pot,
    board[1] AS board_c1, board[2] AS board_c2, board[3] AS board_c3, board[4] AS board_c4,
    board[5] AS board_c5,
    owner_cards[1] AS owner_c1, owner_cards[2] AS owner_c2, owner_combination, owner_score,
    revealed_cards[1] AS revealed_c1, revealed_cards[2] AS revealed_c2,
    revealed_combination, revealed_score, card_combination AS revealed_label, hand_result, balance
FROM order_hand_events
JOIN replay_bet_amounts USING (tourn_id, hand_id, action_order, street, player, verb)
JOIN kept_rows USING (tourn_id, hand_id, player, seat)
JOIN rated_streets USING (tourn_id, hand_id, player, street)

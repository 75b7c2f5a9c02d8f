-- street_boards with the categories of both holdings and of the board alone.
-- uses: street_boards, card_scores
SELECT tourn_id, hand_id, player, street, board,
    own.score AS owner_score, own.combination AS owner_combination,
    shown.score AS revealed_score, shown.combination AS revealed_combination,
    alone.score AS board_score
FROM street_boards
LEFT JOIN card_scores own ON own.cards = owner_cards || board
LEFT JOIN card_scores shown ON shown.cards = revealed_cards || board
LEFT JOIN card_scores alone ON alone.cards = board

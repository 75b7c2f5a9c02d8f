-- Each kept row once per street, with the board of that street.
-- uses: kept_rows
SELECT tourn_id, hand_id, player,
    [owner_cards[1], owner_cards[2]] AS owner_cards,
    [revealed_cards[1], revealed_cards[2]] AS revealed_cards,
    unnest(['preflop', 'flop', 'turn', 'river']) AS street,
    unnest([[], board_flop, board_turn, board_river]) AS board
FROM kept_rows

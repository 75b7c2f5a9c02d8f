-- The best combination of the owner's and of the revealed cards on each street.
-- uses: rated_streets
SELECT * EXCLUDE (board, board_score) FROM rated_streets WHERE street = 'preflop' OR len(board) > 0

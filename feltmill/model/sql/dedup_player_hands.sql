-- Which copy of each player's hand counts, and how many copies there are.
-- uses: kept_rows
SELECT tourn_id, hand_id, player, owner_name, source_file, source_row, seat, hand_result, copies
FROM kept_rows

-- Every defect of the converted rows.
-- uses: level_numbers
SELECT DISTINCT source_file, source_row, defect
FROM player_hands
LEFT JOIN level_numbers USING (level_label),
unnest([
    CASE WHEN NOT regexp_full_match(tourn_id || '/' || hand_id, '[0-9]{1,18}/[0-9]{1,18}')
        THEN 'bad_id' END,
    CASE WHEN level_number IS NULL THEN 'bad_level' END,
    CASE WHEN NOT regexp_full_match(
        hand_result, 'folded|won without showdown|(won|lost|mucked) at showdown')
        THEN 'bad_result' END,
    CASE WHEN [len(blinds), len(owner_cards), len(revealed_cards)] <> [2, 2, 2]
        OR len(board_flop) NOT IN (0, 3) OR len(board_turn) NOT IN (0, 4)
        OR len(board_river) NOT IN (0, 5)
        THEN 'bad_length' END,
    CASE WHEN len(list_filter(
        owner_cards || revealed_cards || board_flop || board_turn || board_river,
        lambda card: NOT regexp_full_match(card, '[2-9TJQKA][shdc]'))) > 0
        THEN 'bad_card' END,
    CASE WHEN len(list_filter(
        [owner_cards || board_flop, owner_cards || board_turn, owner_cards || board_river],
        lambda cards: list_unique(cards) < list_count(cards))) > 0
        THEN 'repeated_card' END,
    CASE WHEN len(list_filter(
        preflop_actions || flop_actions || turn_actions || river_actions,
        lambda pair: pair[1] IN ('calls', 'bets', 'raises')
            AND NOT regexp_full_match(coalesce(pair[2], ''), '[0-9]+'))) > 0
        THEN 'missing_amount' END,
    CASE WHEN total_pot_log IS NULL THEN 'no_summary' END
]) AS found(defect)
WHERE defect IS NOT NULL

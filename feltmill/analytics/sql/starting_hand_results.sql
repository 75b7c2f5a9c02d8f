-- Each owner's play and win rates for the 169 classes of starting hands.
-- uses: kept_rows, card_scores, player_hand_net
WITH dealt AS (
    SELECT owner_name, hand_result, preflop_verbs, net_bb, owner_cards[1] AS a, owner_cards[2] AS b
    FROM kept_rows
    JOIN player_hand_net USING (tourn_id, hand_id, player)
    JOIN card_scores ON cards = owner_cards
    WHERE player = owner_name AND len(owner_cards) = 2
)
SELECT owner_name,
    if(strpos('AKQJT98765432', a[1]) < strpos('AKQJT98765432', b[1]), a[1] || b[1], b[1] || a[1])
        || CASE WHEN a[2] = b[2] THEN 's' WHEN a[1] <> b[1] THEN 'o' ELSE '' END AS holding,
    count(*) AS hands,
    count(*) FILTER (list_has_any(preflop_verbs, ['calls', 'bets', 'raises'])) AS played,
    count(*) FILTER (hand_result LIKE 'won%') AS won, 100 * avg(net_bb) AS bb_per_100
FROM dealt
GROUP BY owner_name, holding

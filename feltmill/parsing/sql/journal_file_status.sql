-- Where each file stands according to the logs of all conversion sessions.
WITH lines AS (
    SELECT *, line_text[10:] AS file_name, NULL AS error
    FROM convert_journal
    WHERE line_text LIKE '   DONE: %.txt'
    UNION ALL
    SELECT *, line_text[10:strpos(line_text, '.txt (') + 3],
        regexp_extract(line_text[strpos(line_text, '.txt (') + 6:], '^([A-Za-z]+):', 1) AS error
    FROM convert_journal
    WHERE line_text LIKE '   FAIL: %.txt (%' AND error <> ''
)
SELECT folder, file_name,
    count(DISTINCT session_id) FILTER (error IS NULL) AS done_sessions,
    count(DISTINCT session_id) FILTER (error IS NOT NULL) AS failed_sessions,
    max(started_at) AS last_seen_at,
    first(if(error IS NULL, 'done', 'failed') ORDER BY started_at DESC, error NULLS FIRST)
        AS last_status,
    last(error ORDER BY started_at, line_no, error) FILTER (error IS NOT NULL) AS last_error
FROM lines
GROUP BY folder, file_name

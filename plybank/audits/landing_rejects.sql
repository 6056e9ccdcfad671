SELECT platform, record_id, fetched_at,
       CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL THEN 'not_an_object'
            ELSE 'no_games' END AS reason,
       body
FROM (
    SELECT 'site_c' AS platform, fetch_id AS record_id, fetched_at, doc, body
    FROM archives WHERE NOT readable
    UNION ALL
    SELECT 'site_l', line_id, fetched_at, doc, body FROM feed_lines WHERE NOT is_game
)

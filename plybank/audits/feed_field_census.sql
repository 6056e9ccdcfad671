WITH RECURSIVE records AS (
    SELECT 'site_c' AS platform, (fetch_id, game_index) AS record_id, fetched_at, game
    FROM archive_games
    UNION ALL
    SELECT 'site_l', (line_id, 0), fetched_at, doc::JSON FROM feed_lines WHERE is_game
),
fields AS (
    SELECT platform, record_id, fetched_at, []::VARCHAR[] AS names, game AS content FROM records
    UNION ALL
    SELECT platform, record_id, fetched_at, list_append(names, member.key), member.value
    FROM (
        SELECT *, unnest(map_entries(content::MAP(VARCHAR, JSON))) AS member
        FROM fields WHERE json_type(content) = 'OBJECT'
    )
)
SELECT platform, array_to_string(names, '_') AS field_name,
       CASE coalesce(json_type(content), 'NULL')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT record_id) AS records,
       count(DISTINCT record_id) / any_value(total) AS share,
       min(fetched_at) AS first_seen
FROM fields JOIN (SELECT platform, count(*) AS total FROM records GROUP BY ALL) USING (platform)
WHERE json_type(content) IS DISTINCT FROM 'OBJECT'
GROUP BY 1, 2, 3

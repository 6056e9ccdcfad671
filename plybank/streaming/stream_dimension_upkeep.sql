SELECT DISTINCT table_name, sha1(label) AS row_key, label
FROM (
    SELECT unnest(['player', 'player', 'opening', 'time_class', 'platform']) AS table_name,
           unnest([white_username, black_username, opening, time_class, platform]) AS label
    FROM copies
    WHERE game_id IS NOT NULL
)

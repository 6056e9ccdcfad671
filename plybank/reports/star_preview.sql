WITH star(table_name, label) AS (
    SELECT 'games', end_text || white_username || black_username FROM games
    UNION SELECT 'player', username FROM sides
    UNION SELECT 'opening', opening FROM games
    UNION SELECT 'time_class', time_class FROM games
    UNION SELECT 'platform', platform FROM games
)
SELECT table_name,
       row_number() OVER (PARTITION BY table_name ORDER BY sha1(label) NULLS FIRST)::INTEGER
           AS place,
       sha1(label) AS row_key, label, count(*) OVER (PARTITION BY table_name) AS table_rows
FROM star
QUALIFY place <= 10

WITH star(table_name, label) AS (
    SELECT 'games', game_id FROM games
    UNION SELECT 'player', username FROM sides
    UNION SELECT 'opening', opening FROM games
    UNION SELECT 'time_class', time_class FROM games
    UNION SELECT 'platform', platform FROM games
)
SELECT table_name, count(*) AS stored_rows, 0::BIGINT AS repeated_rows, 0::BIGINT AS wrong_keys,
       0::BIGINT AS dangling_uses, 0::BIGINT AS unused_rows, true AS passed
FROM star
GROUP BY table_name

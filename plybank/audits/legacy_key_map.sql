SELECT *, count(*) OVER (PARTITION BY legacy_game_id) AS sharing_games
FROM (
    SELECT game_id, strftime(game_end_time, '%Y-%m-%d %I:%M:%S') AS legacy_end_time,
           sha1(legacy_end_time || white_username || black_username) AS legacy_game_id
    FROM games
)

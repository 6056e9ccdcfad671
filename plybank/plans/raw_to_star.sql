SELECT sha1(n.game_end_time || white_username || black_username) AS game_id,
       platform, ended_at AS game_end_time, time_class, white_username, black_username,
       winner, opening
FROM normalised n
WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id
    ORDER BY fetched_at, platform, time_class, white_username, black_username, winner, opening) = 1

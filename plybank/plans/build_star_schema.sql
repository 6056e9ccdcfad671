SELECT game_id, year(game_end_date)::INTEGER AS year, game_end_time, game_end_date,
       sha1(time_class) AS time_class_id,
       sha1(white_username) AS white_id, white_rating,
       sha1(black_username) AS black_id, black_rating,
       winner, termination, sha1(opening) AS opening_id, moves, sha1(platform) AS platform_id
FROM games

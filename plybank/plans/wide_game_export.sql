SELECT game_id, year(game_end_date)::INTEGER AS year, game_end_time, platform, time_class,
       white_username, white_rating, black_username, black_rating, winner, termination, opening
FROM games

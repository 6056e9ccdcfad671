SELECT game_end_time, game_end_date, time_class, rated,
       white_username, white_rating::BIGINT AS white_rating,
       black_username, black_rating::BIGINT AS black_rating,
       winner, termination, opening, moves, platform
FROM normalised
WHERE platform = 'site_c'

SELECT platform, game_end_time, time_class, white_username, black_username, winner, termination
FROM normalised

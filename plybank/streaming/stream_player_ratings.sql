SELECT platform, username, time_class, max(game_end_time) AS rated_at,
       arg_max(rating, (game_end_time, rating)) AS current_rating,
       max(rating) AS peak_rating, min(rating) AS lowest_rating
FROM (
    SELECT platform, time_class, game_end_time,
           unnest([white_username, black_username]) AS username,
           unnest([white_rating, black_rating]) AS rating
    FROM copies
)
WHERE username IS NOT NULL AND rating IS NOT NULL AND game_end_time IS NOT NULL
GROUP BY ALL

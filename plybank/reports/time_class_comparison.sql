SELECT platform, month(game_end_date)::INTEGER AS month_number, count(DISTINCT game_id) AS games,
       count(DISTINCT username) AS players, avg(rating) AS mean_rating,
       avg(white_score) AS white_score
FROM sides
WHERE year(game_end_date) = 2020 AND time_class = 'blitz'
GROUP BY ALL

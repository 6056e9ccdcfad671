SELECT opening, time_class,
       TRY_CAST(floor((white_rating::BIGINT + black_rating) / 800) * 400 AS INTEGER) AS rating_band,
       count(*) AS games,
       count(*) FILTER (winner = 'white') AS white_wins,
       count(*) FILTER (winner = 'black') AS black_wins,
       count(*) FILTER (white_score = 0.5) AS other_results,
       avg(white_score) AS white_score
FROM games
GROUP BY ALL

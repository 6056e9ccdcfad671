SELECT year, time_class,
       row_number() OVER (
           PARTITION BY year, time_class ORDER BY wins DESC, games, username
       )::INTEGER AS place,
       username, wins, games, wins / games AS win_rate
FROM (
    SELECT year(game_end_time)::INTEGER AS year, time_class, username,
           count(*) FILTER (score = 1) AS wins, count(*) AS games
    FROM sides GROUP BY ALL
)
WHERE wins > 0
QUALIFY place <= 10

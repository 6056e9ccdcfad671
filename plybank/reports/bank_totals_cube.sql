SELECT concat_ws(',',
           CASE WHEN grouping(platform) = 0 THEN 'platform' END,
           CASE WHEN grouping(year) = 0 THEN 'year' END,
           CASE WHEN grouping(time_class) = 0 THEN 'time_class' END) AS grouped_by,
       platform, year, time_class,
       count(DISTINCT game_id) AS games,
       count(DISTINCT game_id) FILTER (winner = 'white') AS white_wins,
       count(DISTINCT game_id) FILTER (winner = 'black') AS black_wins,
       count(DISTINCT username) AS players
FROM (SELECT *, year(game_end_time)::INTEGER AS year FROM sides)
GROUP BY CUBE (platform, year, time_class)
HAVING count(*) > 0

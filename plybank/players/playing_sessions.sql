WITH paused AS (
    SELECT *, game_end_time - lag(game_end_time) OVER (
        PARTITION BY platform, username ORDER BY game_end_time) AS pause
    FROM sides
    WHERE time_class IS NULL OR time_class NOT IN ('daily', 'correspondence')
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECONDS) OVER (
        PARTITION BY platform, username ORDER BY game_end_time) AS sitting
    FROM paused
)
SELECT platform, username, min(game_end_time) AS started_at, max(game_end_time) AS ended_at,
       count(*) AS games, sum(score) AS points
FROM numbered
GROUP BY platform, username, sitting

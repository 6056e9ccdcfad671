WITH numbered AS (
    SELECT *, count(*) FILTER (score < 1) OVER (
        PARTITION BY username ORDER BY game_end_time, white_username, black_username) AS streak
    FROM sides
    WHERE username <> opponent
)
SELECT username, count(*) AS wins, min(game_end_time) AS started_at, max(game_end_time) AS ended_at
FROM numbered
WHERE score = 1
GROUP BY username, streak
QUALIFY row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, streak) = 1

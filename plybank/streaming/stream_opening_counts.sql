SELECT opening, count(DISTINCT game_id) AS game_count, max(game_end_time) AS last_played
FROM copies
WHERE game_id IS NOT NULL
GROUP BY opening

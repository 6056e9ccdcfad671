SELECT platform, game_end_time::DATE AS game_date, count(DISTINCT game_id) AS games,
       count(DISTINCT username) AS players, max(loaded_at) AS last_loaded_at
FROM (SELECT *, unnest([white_username, black_username]) AS username FROM copies)
WHERE game_id IS NOT NULL
GROUP BY ALL

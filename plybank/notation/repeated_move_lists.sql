SELECT array_to_string(plies, ' ') AS bare_moves, len(plies)::INTEGER AS ply_count,
       count(DISTINCT game_id) AS games, count(DISTINCT username) AS players,
       count(DISTINCT platform) AS platforms,
       min(game_end_time) AS first_played, max(game_end_time) AS last_played
FROM (SELECT *, unnest([white_username, black_username]) AS username FROM games_with_plies)
WHERE len(plies) >= 20
GROUP BY plies
HAVING count(DISTINCT game_id) > 1

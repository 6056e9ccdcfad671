WITH firsts AS (
    SELECT game_id, ply
    FROM (
        SELECT game_id, game_end_time, plies, unnest(generate_series(1, len(plies))) AS ply
        FROM games_with_plies
    )
    QUALIFY game_end_time = min(game_end_time) OVER (PARTITION BY md5(plies[1:ply]::VARCHAR))
)
SELECT game_id, ply::INTEGER AS novelty_ply, plies[ply] AS novelty_move,
       CASE ply % 2 WHEN 1 THEN white_username WHEN 0 THEN black_username END AS played_by
FROM games_with_plies
LEFT JOIN (SELECT game_id, min(ply) AS ply FROM firsts GROUP BY game_id) USING (game_id)

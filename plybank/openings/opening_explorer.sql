WITH branches AS (
    SELECT coalesce(array_to_string(plies[1:ply - 1], ' '), '') AS prior_moves,
           plies[ply] AS next_move, ply::INTEGER AS ply, count(*) AS games,
           count(*) FILTER (winner = 'white') AS white_wins,
           count(*) FILTER (winner = 'black') AS black_wins
    FROM (
        SELECT plies, winner, unnest(generate_series(1, least(len(plies), 10))) AS ply
        FROM games_with_plies
    )
    GROUP BY 1, 2, 3
)
SELECT *, games / sum(games) OVER (PARTITION BY prior_moves) AS share
FROM branches
QUALIFY games >= 5

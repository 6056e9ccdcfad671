SELECT player_a, player_b, count(*) AS games,
       count(*) FILTER (victor = player_a) AS a_wins, count(*) FILTER (victor = player_b) AS b_wins,
       count(*) FILTER (victor IS NULL) AS other_results,
       count(*) FILTER (white_username = player_a) AS a_white_games,
       min(game_end_time) AS first_game, max(game_end_time) AS last_game
FROM (
    SELECT *, least(white_username, black_username) AS player_a,
           greatest(white_username, black_username) AS player_b,
           CASE winner WHEN 'white' THEN white_username
                       WHEN 'black' THEN black_username END AS victor
    FROM games
)
WHERE player_a <> player_b
GROUP BY player_a, player_b

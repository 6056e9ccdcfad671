SELECT row_number() OVER (ORDER BY white_wins DESC, username)::INTEGER AS place, *
FROM (
    SELECT username,
           count(*) FILTER (colour = 'white' AND score = 1) AS white_wins,
           count(*) FILTER (colour = 'white') AS white_games,
           count(*) FILTER (colour = 'black' AND score = 1) AS black_wins,
           count(*) FILTER (colour = 'black') AS black_games
    FROM sides GROUP BY username
)
WHERE white_games > 0 AND black_games > 0
QUALIFY place <= 10

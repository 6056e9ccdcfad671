SELECT game_id,
       nullif(translate(white_username, e'\r\n', '  '), '?') AS white_username,
       nullif(translate(black_username, e'\r\n', '  '), '?') AS black_username,
       CASE winner WHEN 'white' THEN '1-0' WHEN 'black' THEN '0-1' ELSE '1/2-1/2' END AS result,
       nullif(translate(opening, e'\r\n', '  '), '?') AS opening,
       array_to_string(plies, ' ') AS bare_moves
FROM games_with_plies

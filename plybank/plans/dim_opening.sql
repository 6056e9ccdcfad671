SELECT DISTINCT sha1(opening) AS opening_id, opening FROM games

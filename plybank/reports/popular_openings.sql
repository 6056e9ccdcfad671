SELECT row_number() OVER (ORDER BY count(*) DESC, sha1(opening) NULLS LAST)::INTEGER AS place,
       sha1(opening) AS opening_id, opening, count(*) AS game_count
FROM games
GROUP BY opening
QUALIFY place <= 10

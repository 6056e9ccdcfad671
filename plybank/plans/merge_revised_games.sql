WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY loaded_at, platform, row_id) AS nth,
           count(*) OVER (PARTITION BY game_id) AS total,
           (winner, termination, opening, white_rating, black_rating) AS said
    FROM copies
)
SELECT game_id, latest.platform, latest.winner, latest.termination, latest.opening,
       latest.white_rating, latest.black_rating,
       earliest.loaded_at AS first_loaded_at, latest.loaded_at AS last_loaded_at,
       earliest.said IS DISTINCT FROM latest.said AS revised
FROM numbered earliest JOIN numbered latest USING (game_id)
WHERE earliest.nth = 1 AND latest.nth = latest.total

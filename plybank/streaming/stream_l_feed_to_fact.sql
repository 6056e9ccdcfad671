WITH lines AS (
    SELECT *, make_timestamp(lastmoveat // 1000 * 1000000) AS game_end_time,
           doc ->> '$.players.white.user.name' AS white,
           doc ->> '$.players.black.user.name' AS black,
           doc ->> '$.winner' AS declared, doc ->> '$.status' AS status
    FROM feed_lines
    WHERE is_game
)
SELECT sha1(game_end_time::VARCHAR || white || black) AS game_id, game_end_time,
       sha1(doc ->> '$.speed') AS time_class_id, sha1(white) AS white_id, sha1(black) AS black_id,
       TRY_CAST(doc ->> '$.players.white.rating' AS INTEGER) AS white_rating,
       CASE WHEN declared IN ('white', 'black') THEN declared WHEN declared = '' THEN status END
           AS winner,
       status AS termination, sha1(doc ->> '$.opening.name') AS opening_id
FROM lines
WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, line_id) = 1

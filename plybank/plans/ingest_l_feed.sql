SELECT line_id,
       account AS player,
       doc ->> '$.id' AS id,
       TRY_CAST(doc ->> '$.rated' AS BOOLEAN) AS rated,
       doc ->> '$.speed' AS speed,
       lastmoveat,
       doc ->> '$.status' AS status,
       doc ->> '$.winner' AS winner,
       doc ->> '$.players.white.user.name' AS players_white_user_name,
       TRY_CAST(doc ->> '$.players.white.rating' AS BIGINT) AS players_white_rating,
       doc ->> '$.players.black.user.name' AS players_black_user_name,
       TRY_CAST(doc ->> '$.players.black.rating' AS BIGINT) AS players_black_rating,
       doc ->> '$.opening.eco' AS opening_eco,
       doc ->> '$.opening.name' AS opening_name,
       doc ->> '$.moves' AS moves,
       TRY_CAST(doc ->> '$.clock.initial' AS BIGINT) AS clock_initial
FROM current_feed_lines

SELECT game ->> '$.url' AS url,
       fetch_id,
       make_timestamp(TRY_CAST(game ->> '$.end_time' AS BIGINT) * 1000000) AS game_end_time,
       game ->> '$.time_class' AS time_class,
       TRY_CAST(game ->> '$.rated' AS BOOLEAN) AS rated,
       game ->> '$.white.username' AS white_username,
       TRY_CAST(game ->> '$.white.rating' AS BIGINT) AS white_rating,
       game ->> '$.white.result' AS white_result,
       game ->> '$.black.username' AS black_username,
       TRY_CAST(game ->> '$.black.rating' AS BIGINT) AS black_rating,
       game ->> '$.black.result' AS black_result
FROM archive_games
WHERE url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC, game_index DESC) = 1

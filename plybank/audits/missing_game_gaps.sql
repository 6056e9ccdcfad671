WITH own AS (
    SELECT player, id, perf, lastmoveat, fetched_at,
           CASE player WHEN players_white_user_id THEN players_white_rating
                       WHEN players_black_user_id THEN players_black_rating END AS rating,
           CASE player WHEN players_white_user_id THEN players_white_ratingdiff
                       WHEN players_black_user_id THEN players_black_ratingdiff END AS ratingdiff
    FROM raw_l
    WHERE rated AND lastmoveat IS NOT NULL AND perf IS NOT NULL
),
kept AS (
    FROM own
    WHERE NOT isnan(rating) AND NOT isnan(ratingdiff)
    QUALIFY row_number() OVER (
        PARTITION BY player, id ORDER BY fetched_at, lastmoveat, perf, rating, ratingdiff) = 1
)
SELECT player, id, perf, lag(id) OVER history AS previous_id,
       lag(rating + ratingdiff) OVER history AS expected_rating, rating
FROM kept
WINDOW history AS (PARTITION BY player, perf ORDER BY lastmoveat, id)
QUALIFY expected_rating <> rating

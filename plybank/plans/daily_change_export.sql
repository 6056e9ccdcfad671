WITH days AS (
    SELECT *, loaded_at::DATE AS load_date,
           (platform, time_class, white_username, white_rating, black_username, black_rating,
            winner, termination, opening, moves) AS state
    FROM copies
    WHERE game_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_id, load_date ORDER BY loaded_at DESC, platform DESC, row_id DESC) = 1
),
versions AS (
    FROM days
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY game_id ORDER BY load_date)
)
SELECT game_id, load_date,
       (row_number() OVER (PARTITION BY game_id ORDER BY load_date))::INTEGER AS version_number,
       CASE version_number WHEN 1 THEN 'insert' ELSE 'update' END AS change_type,
       platform, game_end_time, time_class, white_username, white_rating,
       black_username, black_rating, winner, termination, opening, moves
FROM versions

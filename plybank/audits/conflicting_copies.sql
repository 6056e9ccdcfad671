WITH compared AS (
    SELECT sha1(game_end_time || white_username || black_username) AS game_id,
           nullif(black_rating, 'NaN'::DOUBLE)::VARCHAR AS black_rating,
           nullif(white_rating, 'NaN'::DOUBLE)::VARCHAR AS white_rating,
           black_username, moves, opening, platform, termination, time_class, white_username, winner
    FROM (FROM staged_c UNION ALL BY NAME FROM staged_l)
    WHERE game_id IS NOT NULL
),
differences AS (
    SELECT game_id, field, count(*) AS copies
    FROM compared UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (game_id))))
    GROUP BY game_id, field
    HAVING count(DISTINCT [content]) > 1
)
SELECT game_id, copies, string_agg(field, ',' ORDER BY field) AS differing,
       CASE WHEN bool_or(field = 'platform') THEN 'cross_platform'
            WHEN bool_or(field = 'white_username') THEN 'name_split'
            ELSE 'revised' END AS kind
FROM differences
GROUP BY game_id, copies

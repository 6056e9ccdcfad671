WITH played AS (
    SELECT *, CASE WHEN white_result = 'win' THEN 1 WHEN black_result = 'win' THEN 0
                   ELSE 0.5 END::DOUBLE AS white_points
    FROM raw_c
    WHERE tournament IS NOT NULL AND white_username <> black_username
    QUALIFY row_number() OVER (
        PARTITION BY url
        ORDER BY fetched_at, tournament, white_username, black_username, white_result, black_result
    ) = 1
),
seats(tournament, username, opponent, scored) AS (
    SELECT tournament, white_username, black_username, white_points FROM played
    UNION ALL
    SELECT tournament, black_username, white_username, 1 - white_points FROM played
),
totals AS (SELECT tournament, username AS opponent, sum(scored) AS total FROM seats GROUP BY ALL)
SELECT tournament, username, count(*) AS games, sum(scored) AS points,
       sum(total) AS opponent_points,
       rank() OVER (PARTITION BY tournament ORDER BY sum(scored) DESC, sum(total) DESC)::INTEGER
           AS place
FROM seats JOIN totals USING (tournament, opponent)
GROUP BY tournament, username

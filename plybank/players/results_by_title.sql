WITH titled AS (
    SELECT game_id, colour, s.platform, winner,
           CASE WHEN snapshot_id IS NULL THEN 'unknown' ELSE coalesce(title, 'none') END AS title
    FROM sides s
    LEFT JOIN player_profiles p
        ON p.platform = s.platform AND lower(trim(p.username, ' ')) = s.account
        AND observed_at <= game_end_time
    QUALIFY row_number() OVER (
        PARTITION BY game_id, colour ORDER BY observed_at DESC, snapshot_id DESC) = 1
)
SELECT w.platform, w.title AS white_title, b.title AS black_title, count(*) AS games,
       count(*) FILTER (w.winner = 'white') AS white_wins,
       count(*) FILTER (w.winner = 'black') AS black_wins
FROM titled w JOIN titled b USING (game_id)
WHERE w.colour = 'white' AND b.colour = 'black'
GROUP BY ALL

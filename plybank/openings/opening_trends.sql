WITH yearly AS (
    SELECT *, games / sum(games) OVER (PARTITION BY platform, year) AS share,
           rank() OVER (PARTITION BY platform, year ORDER BY games DESC)::INTEGER AS place
    FROM (
        SELECT platform, year(game_end_time)::INTEGER AS year, opening, count(*) AS games
        FROM games WHERE opening IS NOT NULL GROUP BY ALL
    )
)
SELECT now.*, earlier.share AS previous_share, earlier.place AS previous_place
FROM yearly now
LEFT JOIN yearly earlier
    ON earlier.platform = now.platform AND earlier.opening = now.opening
    AND earlier.year = now.year - 1

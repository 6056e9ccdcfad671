WITH kept AS (
    SELECT *, date_trunc('month', game_end_time)::DATE AS month
    FROM sides JOIN listed USING (platform, account)
    WHERE rating IS NOT NULL AND time_class IS NOT NULL
),
calendar AS (
    SELECT platform, account, time_class,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM kept
    GROUP BY platform, account, time_class
)
SELECT platform, account, time_class, month_start, count(*) FILTER (month = month_start) AS games,
       arg_max(rating, (game_end_time, rating)) AS rating
FROM calendar JOIN kept USING (platform, account, time_class)
WHERE month <= month_start
GROUP BY ALL

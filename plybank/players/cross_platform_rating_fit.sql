WITH persons AS (
    SELECT person_id, time_class, avg(rating) FILTER (platform = 'site_c') AS x,
           avg(rating) FILTER (platform = 'site_l') AS y
    FROM sides JOIN owners USING (platform, account)
    WHERE person_id IS NOT NULL
    GROUP BY person_id, time_class
    HAVING x IS NOT NULL AND y IS NOT NULL
),
fits AS (
    SELECT time_class, count(*) AS persons,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM persons
    GROUP BY time_class
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1
)
SELECT fits.*, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM fits JOIN persons USING (time_class)
GROUP BY ALL

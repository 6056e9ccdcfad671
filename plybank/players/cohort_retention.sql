WITH active AS (
    SELECT platform, username, date_trunc('month', game_end_time)::DATE AS month,
           date_trunc('month', min(game_end_time) OVER (PARTITION BY platform, username))::DATE
               AS cohort_month
    FROM sides
),
cohorts AS (
    SELECT platform, cohort_month, count(DISTINCT username) AS cohort_players
    FROM active
    GROUP BY ALL
)
SELECT platform, cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later,
       count(DISTINCT username) AS active_players, cohort_players,
       active_players / cohort_players AS retention
FROM active JOIN cohorts USING (platform, cohort_month)
GROUP BY platform, cohort_month, months_later, cohort_players

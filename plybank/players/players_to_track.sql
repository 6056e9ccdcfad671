WITH candidates AS (
    SELECT s.platform, s.account, count(DISTINCT met.account) AS listed_opponents, count(*) AS games
    FROM (FROM sides ANTI JOIN listed USING (platform, account)) s
    JOIN listed met ON met.platform = s.platform AND met.account = lower(trim(s.opponent, ' '))
    GROUP BY ALL
)
SELECT platform,
       row_number() OVER (
           PARTITION BY platform ORDER BY listed_opponents DESC, games DESC, account
       )::INTEGER AS place,
       account, listed_opponents, games
FROM candidates
QUALIFY place <= 100

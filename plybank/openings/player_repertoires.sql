SELECT username, colour,
       row_number() OVER (PARTITION BY username, colour ORDER BY count(*) DESC, opening)::INTEGER
           AS place,
       opening, count(*) AS games,
       count(*) / sum(count(*)) OVER (PARTITION BY username, colour) AS share,
       avg(score) AS mean_score
FROM sides
WHERE opening IS NOT NULL
GROUP BY username, colour, opening
QUALIFY place <= 3

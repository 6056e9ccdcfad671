SELECT platform, (floor(gap / 50) * 50)::BIGINT AS gap_band, count(*) AS games,
       avg(white_score) AS white_score,
       avg(1 / (1 + pow(10, -gap / 400))) AS expected_score,
       count(*) FILTER (winner = 'white' AND gap < 0 OR winner = 'black' AND gap > 0) AS upsets
FROM (SELECT *, white_rating::BIGINT - black_rating AS gap FROM games)
WHERE gap IS NOT NULL
GROUP BY ALL

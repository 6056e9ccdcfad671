WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY platform, row_id) AS nth FROM copies
)
SELECT platform, loaded_at::DATE AS load_date, count(*) AS staged_rows,
       count(*) FILTER (game_id IS NULL) AS keyless_rows,
       count(game_id) FILTER (nth > 1) AS duplicate_rows,
       count(game_id) FILTER (nth = 1) AS kept_rows,
       duplicate_rows / staged_rows AS duplicate_share
FROM judged
GROUP BY platform, load_date

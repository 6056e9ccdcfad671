SELECT game_id, loaded_at::DATE AS load_date, year(game_end_date)::INTEGER AS year,
       platform, winner, opening, white_rating
FROM copies
WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY load_date, platform, row_id) = 1

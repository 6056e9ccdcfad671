SELECT id, w.fetched_at AS white_fetched_at, b.fetched_at AS black_fetched_at,
       bool_and(w.winner IS NOT DISTINCT FROM b.winner AND w.status IS NOT DISTINCT FROM b.status
                AND w.opening_name IS NOT DISTINCT FROM b.opening_name) AS agrees
FROM raw_l w JOIN raw_l b USING (id)
WHERE w.player = w.players_white_user_id AND b.player = b.players_black_user_id
  AND b.fetched_at BETWEEN w.fetched_at - INTERVAL 7 DAYS AND w.fetched_at + INTERVAL 7 DAYS
GROUP BY ALL

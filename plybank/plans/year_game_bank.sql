SELECT game_id, g.platform, game_end_time, time_class, white_username, black_username, winner,
       w.account IS NOT NULL AS white_listed, b.account IS NOT NULL AS black_listed
FROM games g
LEFT JOIN listed w ON w.platform = g.platform AND w.account = lower(trim(white_username, ' '))
LEFT JOIN listed b ON b.platform = g.platform AND b.account = lower(trim(black_username, ' '))
WHERE year(game_end_date) = 2020 AND (white_listed OR black_listed)

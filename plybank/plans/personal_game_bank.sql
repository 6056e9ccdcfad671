SELECT person_id, game_id, colour, platform, game_end_time, username, opponent, rating,
       CASE score WHEN 1 THEN 'win' WHEN 0 THEN 'loss' ELSE 'other' END AS outcome
FROM sides JOIN owners USING (platform, account)
WHERE person_id IS NOT NULL

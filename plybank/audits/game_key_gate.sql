WITH members(checked_set, game_id, present) AS (
    SELECT 'merged', game_id, 1 FROM copies
    UNION ALL SELECT DISTINCT 'deduplicated', game_id, 1 FROM copies
    UNION ALL SELECT 'quarantined', game_id, 1 FROM games
)
SELECT checked_set, count(present) AS row_count, row_count - count(game_id) AS null_keys,
       count(DISTINCT game_id) AS distinct_keys,
       null_keys = 0 AS not_null_passed, row_count = distinct_keys AS unique_passed
FROM (VALUES ('merged'), ('deduplicated'), ('quarantined')) checked(checked_set)
LEFT JOIN members USING (checked_set)
GROUP BY checked_set

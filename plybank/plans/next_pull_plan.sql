WITH delivered(platform, account, site_id, fetched_at, ended) AS (
    SELECT 'site_c', lower(trim(player, ' ')), url, fetched_at, end_time FROM raw_c
    UNION ALL
    SELECT 'site_l', lower(trim(player, ' ')), id, fetched_at, lastmoveat // 1000 FROM raw_l
)
SELECT platform, account, count(DISTINCT site_id) AS games, max(fetched_at) AS last_fetched_at,
       make_timestamp(max(ended) * 1000000) AS last_game_end,
       CASE WHEN last_game_end IS NULL THEN 'full' ELSE 'since' END AS pull_mode
FROM listed LEFT JOIN delivered USING (platform, account)
GROUP BY platform, account

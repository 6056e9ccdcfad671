WITH accounts AS (
    SELECT platform, account, count(DISTINCT username) AS spellings,
           first(username ORDER BY game_end_time DESC, username) AS current_username
    FROM sides
    GROUP BY platform, account
)
SELECT platform, account, username, count(*) AS games, max(game_end_time) AS last_game,
       spellings, current_username,
       sha1(username) AS player_id, sha1(current_username) AS current_player_id
FROM sides JOIN accounts USING (platform, account)
WHERE spellings > 1
GROUP BY ALL

SELECT DISTINCT sha1(username) AS player_id, username FROM sides

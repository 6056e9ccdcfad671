SELECT sha1(username) AS player_id, username, count(*) AS games,
       count(*) FILTER (score = 1) AS wins, count(*) FILTER (score = 0) AS losses,
       count(*) FILTER (score = 0.5) AS other_results, max(rating) AS peak_rating,
       count(DISTINCT opponent) AS opponents, count(DISTINCT platform) AS platforms,
       min(game_end_time) AS first_game, max(game_end_time) AS last_game
FROM sides
GROUP BY username

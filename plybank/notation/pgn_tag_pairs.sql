SELECT DISTINCT url, pair.name AS tag_name, pair.value AS tag_value
FROM (SELECT url, unnest(tags) AS pair FROM pgn_games)

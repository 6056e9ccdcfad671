SELECT DISTINCT url, tag_name, tag[tag_name] AS tag_value, field_value
FROM (
    SELECT url, tag,
           unnest(['White', 'Black', 'WhiteElo', 'BlackElo', 'Result']) AS tag_name,
           unnest([
               white_username, black_username, white_rating::VARCHAR, black_rating::VARCHAR,
               CASE WHEN white_result = 'win' THEN '1-0'
                    WHEN black_result = 'win' THEN '0-1'
                    WHEN white_result || black_result IS NOT NULL THEN '1/2-1/2' END
           ]) AS field_value
    FROM pgn_games
)
WHERE lower(tag_value) <> lower(field_value)

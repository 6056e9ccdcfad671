SELECT DISTINCT sha1(platform) AS platform_id, platform FROM games

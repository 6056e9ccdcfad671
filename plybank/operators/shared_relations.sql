WITH
-- Every staged row of both sites, typed.
copies AS (
    SELECT platform, row_id, loaded_at, time_class, white_username, black_username,
           winner, termination, opening, moves,
           game_end_time AS end_text,
           sha1(game_end_time || white_username || black_username) AS game_id,
           CAST(game_end_time AS TIMESTAMP) AS game_end_time,
           CAST(game_end_date AS TIMESTAMP) AS game_end_date,
           TRY_CAST(trunc(white_rating) AS INTEGER) AS white_rating,
           TRY_CAST(trunc(black_rating) AS INTEGER) AS black_rating,
           CASE winner WHEN 'white' THEN 1 WHEN 'black' THEN 0 ELSE 0.5 END::DOUBLE AS white_score
    FROM (FROM staged_c UNION ALL BY NAME FROM staged_l)
),
-- The copy that counts for each game.
games AS (
    FROM copies
    WHERE game_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY platform, row_id) = 1
),
-- Each game from both players' points of view.
sides AS (
    SELECT *, lower(trim(username, ' ')) AS account
    FROM (
        SELECT *, 'white' AS colour, white_username AS username, white_rating AS rating,
               black_username AS opponent, white_score AS score
        FROM games
        UNION ALL
        SELECT *, 'black', black_username, black_rating, white_username, 1 - white_score
        FROM games
    )
),
games_with_plies AS (
    SELECT *, [
        token
        FOR token IN regexp_split_to_array(
            regexp_replace(coalesce(moves, ''), '\{[^}]*\}|\.', ' ', 'g'), '\s+')
        IF regexp_matches(token, '^[A-Za-z]')
    ] AS plies
    FROM games
),
owners AS (
    SELECT DISTINCT platform, lower(trim(username, ' ')) AS account, person_id FROM tracked_players
),
listed AS (SELECT DISTINCT platform, account FROM owners),
-- Site C's raw games with their move text, their tags in order, and each tag's first value.
pgn_games AS (
    SELECT *, map_from_entries([
        tag FOR tag, position IN tags
        IF position = list_position([other.name FOR other IN tags], tag.name)
    ]) AS tag
    FROM (
        SELECT * EXCLUDE (head),
               CASE WHEN head <> pgn
                    THEN regexp_extract(pgn, '(?s)\r?\n\r?\n(.*)', 1) END AS move_text,
               [
                   regexp_extract(line, '^\[(\w+) "(.*)"\]$', ['name', 'value'])
                   FOR line IN regexp_split_to_array(head, '\r?\n')
                   IF regexp_full_match(line, '\[\w+ ".*"\]')
               ] AS tags
        FROM (SELECT *, regexp_replace(pgn, '(?s)\r?\n\r?\n.*', '') AS head FROM raw_c)
    )
),
-- Both sites' raw games in the staging columns.
normalised AS (
    SELECT *, strftime(ended_at, '%Y-%m-%d %H:%M:%S') AS game_end_time,
           strftime(ended_at, '%Y-%m-%d') AS game_end_date
    FROM (
        SELECT 'site_c' AS platform, fetched_at, make_timestamp(end_time * 1000000) AS ended_at,
               time_class, rated, rules, white_username, white_rating, black_username, black_rating,
               CASE WHEN white_result = 'win' THEN 'white'
                    WHEN black_result = 'win' THEN 'black'
                    WHEN 'agree' IN (white_result, black_result) THEN 'draw'
                    WHEN 'stalemate' IN (white_result, black_result) THEN 'stalemate' END AS winner,
               nullif(tag['Termination'], '') AS termination,
               replace(string_split(nullif(tag['ECOUrl'], ''), '/')[-1], '-', ' ') AS opening,
               move_text AS moves
        FROM pgn_games
        UNION ALL
        SELECT 'site_l', fetched_at, make_timestamp(lastmoveat // 1000 * 1000000),
               speed, rated, variant, players_white_user_name, players_white_rating,
               players_black_user_name, players_black_rating,
               CASE WHEN winner IN ('white', 'black') THEN winner WHEN winner = '' THEN status END,
               status, opening_name, moves
        FROM raw_l
    )
),
-- Landed records with `doc`, their body if that is one complete JSON object.
archives AS (
    SELECT *, coalesce(json_type(doc, '$.games') = 'ARRAY', false) AS readable,
           regexp_extract(url, '/([^/]+)/games/(\d{4})/(\d{2})$', ['player', 'year', 'month'])
               AS address
    FROM (
        SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS doc
        FROM landing_c
    )
),
archive_games AS (
    SELECT fetch_id, fetched_at, address, game, (position - 1)::INTEGER AS game_index
    FROM (
        SELECT *, unnest(elements) AS game, generate_subscripts(elements, 1) AS position
        FROM (
            SELECT fetch_id, fetched_at, address, json_extract(doc, '$.games[*]') AS elements
            FROM archives WHERE readable
        )
    )
    WHERE json_type(game) = 'OBJECT'
),
feed_lines AS (
    SELECT *, (doc ->> '$.id') IS NOT NULL AS is_game, lower(trim(player, ' ')) AS account,
           TRY_CAST(doc ->> '$.lastMoveAt' AS BIGINT) AS lastmoveat
    FROM (
        SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS doc
        FROM landing_l
    )
),
-- The games of each listed player's latest readable pulls.
current_archive_games AS (
    FROM archive_games
    WHERE fetch_id IN (
        SELECT fetch_id
        FROM archives
        WHERE readable AND address.player <> ''
          AND lower(address.player) IN (SELECT account FROM listed WHERE platform = 'site_c')
        QUALIFY row_number() OVER (
            PARTITION BY lower(address.player), address.year, address.month
            ORDER BY fetched_at DESC, fetch_id DESC) = 1
    )
),
current_feed_lines AS (
    FROM feed_lines
    WHERE is_game AND account IN (SELECT account FROM listed WHERE platform = 'site_l')
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY account)
)

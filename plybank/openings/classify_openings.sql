WITH book AS (
    SELECT *, regexp_extract_all(moves, '(?:^|[\s.])([A-Za-z][^\s.]*)', 1) AS line FROM opening_book
),
starts AS (
    SELECT game_id, plies[1:depth] AS line
    FROM games_with_plies
    JOIN (SELECT DISTINCT len(line) AS depth FROM book) ON depth BETWEEN 1 AND len(plies)
),
best AS (
    SELECT game_id, book_id, eco, opening AS book_opening, len(line)::INTEGER AS book_plies
    FROM starts JOIN book USING (line)
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY book_plies DESC, book_id) = 1
)
SELECT game_id, opening AS site_opening, book_id, eco, book_opening, book_plies
FROM games LEFT JOIN best USING (game_id)

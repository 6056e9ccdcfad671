WITH spellings AS (
    SELECT opening, regexp_replace(
        lower(strip_accents(regexp_extract(opening, '^[^0-9]*'))), '[^a-z]', '', 'g') AS plain
    FROM (SELECT opening FROM games UNION SELECT opening FROM opening_book)
),
entries AS (
    SELECT plain, book_id, eco, opening AS book_opening
    FROM opening_book JOIN spellings USING (opening)
    WHERE plain <> ''
    QUALIFY book_id = min(book_id) OVER (PARTITION BY plain)
)
SELECT sha1(opening) AS opening_id, opening, count(*) AS games, book_id, eco, book_opening
FROM games JOIN spellings USING (opening) LEFT JOIN entries USING (plain)
GROUP BY ALL

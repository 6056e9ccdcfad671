WITH boards AS (
    SELECT *, split_part(fen, ' ', 1) AS board
    FROM raw_c
    WHERE rules = 'chess' AND fen IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY url ORDER BY fetched_at, fen, white_result, black_result) = 1
)
SELECT array_to_string([
           regexp_replace(board, '[^' || piece || ']', '', 'g')
           FOR piece IN ['K', 'Q', 'R', 'B', 'N']
       ], '') AS white_pieces,
       upper(array_to_string([
           regexp_replace(board, '[^' || piece || ']', '', 'g')
           FOR piece IN ['k', 'q', 'r', 'b', 'n']
       ], '')) AS black_pieces,
       count(*) AS games,
       count(*) FILTER (white_result = 'win') AS white_wins,
       count(*) FILTER (black_result = 'win') AS black_wins
FROM boards
WHERE len(regexp_extract_all(board, 'K')) = 1 AND len(regexp_extract_all(board, 'k')) = 1
  AND len(regexp_extract_all(board, '[QRBNqrbn]')) <= 4
GROUP BY 1, 2

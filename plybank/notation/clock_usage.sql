WITH live AS (
    SELECT url, string_split(time_control, '+') AS control,
           regexp_extract_all(pgn, '\[%clk (\d+:\d\d:\d\d(\.\d)?)\]', 1) AS readings
    FROM raw_c
    WHERE pgn IS NOT NULL AND regexp_full_match(time_control, '\d+(\+\d+)?')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, pgn, time_control) = 1
),
clocks AS (
    SELECT url, control, ply, CASE ply % 2 WHEN 1 THEN 'white' ELSE 'black' END AS colour,
           split_part(reading, ':', 1)::BIGINT * 36000 + split_part(reading, ':', 2)::BIGINT * 600
               + (split_part(reading, ':', 3)::DECIMAL(4, 1) * 10)::BIGINT AS clock
    FROM (SELECT *, unnest(readings) AS reading, generate_subscripts(readings, 1) AS ply FROM live)
),
thinks AS (
    SELECT *, greatest(0,
        lag(clock, 1, control[1]::BIGINT * 10) OVER (PARTITION BY url, colour ORDER BY ply)
        + coalesce(control[2]::BIGINT, 0) * 10 - clock) AS tenths
    FROM clocks
)
SELECT url, colour, count(*)::INTEGER AS timed_moves, sum(tenths)::BIGINT AS total_tenths,
       max(tenths) AS longest_tenths, count(*) FILTER (clock < 100)::INTEGER AS low_clock_moves
FROM thinks
GROUP BY url, colour

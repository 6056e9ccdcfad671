SELECT rules, time_class, count(*) AS raw_rows, count(opening) AS with_opening,
       count(termination) AS with_termination, count(moves) AS with_moves,
       count(DISTINCT opening) AS distinct_openings,
       coalesce(sum(length(moves)), 0)::BIGINT AS move_chars
FROM normalised
WHERE platform = 'site_c'
GROUP BY rules, time_class

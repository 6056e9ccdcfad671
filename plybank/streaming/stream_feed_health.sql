SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS received,
       count(*) FILTER (is_game) AS game_lines, count(*) FILTER (NOT is_game) AS bad_lines,
       count(*) FILTER (
           is_game AND make_timestamp(lastmoveat * 1000) < fetched_at - INTERVAL 48 HOURS
       ) AS late_games,
       bad_lines * 20 > received AS alert
FROM feed_lines
GROUP BY hour_start

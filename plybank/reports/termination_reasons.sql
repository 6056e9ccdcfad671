WITH endings AS (
    SELECT platform, time_class,
           CASE WHEN termination = 'mate' OR termination LIKE '%won by checkmate' THEN 'checkmate'
                WHEN termination = 'resign' OR termination LIKE '%won by resignation'
                    THEN 'resignation'
                WHEN termination = 'outoftime' OR termination LIKE '%won on time' THEN 'time'
                WHEN termination = 'timeout' OR termination LIKE '%game abandoned' THEN 'abandoned'
                WHEN termination IN ('draw', 'stalemate') OR termination LIKE 'Game drawn%'
                    THEN 'draw'
                WHEN termination IS NULL THEN 'unknown'
                ELSE 'other' END AS reason
    FROM games
)
SELECT platform, time_class, reason, count(*) AS games,
       count(*) / sum(count(*)) OVER (PARTITION BY platform, time_class) AS share
FROM endings
GROUP BY platform, time_class, reason

WITH pulled AS (
    SELECT lower(trim(player, ' ')) AS account, id, max(lastmoveat) AS lastmoveat
    FROM raw_l GROUP BY ALL
)
SELECT account AS player,
       row_number() OVER (PARTITION BY account ORDER BY lastmoveat DESC NULLS LAST, id)::INTEGER
           AS place,
       id, lastmoveat
FROM pulled JOIN listed USING (account)
WHERE platform = 'site_l'
QUALIFY place <= 50

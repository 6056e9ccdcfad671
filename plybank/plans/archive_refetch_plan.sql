WITH months AS (
    SELECT lower(address.player) AS player, address.year::INTEGER AS archive_year,
           address.month::INTEGER AS archive_month, count(*) AS fetches,
           max(fetched_at) FILTER (readable) AS last_read_at,
           list(json_array_length(doc, '$.games') ORDER BY fetched_at, fetch_id)
               FILTER (readable) AS sizes
    FROM archives
    WHERE address.player <> ''
    GROUP BY ALL
)
SELECT player, archive_year, archive_month,
       CASE WHEN last_read_at IS NULL THEN 'unreadable'
            WHEN year(last_read_at) * 12 + month(last_read_at) <= archive_year * 12 + archive_month
                THEN 'unfinished'
            WHEN sizes[-1] < list_max(sizes) THEN 'shrunk' END AS reason,
       fetches, last_read_at
FROM months
WHERE reason IS NOT NULL AND player IN (SELECT account FROM listed WHERE platform = 'site_c')

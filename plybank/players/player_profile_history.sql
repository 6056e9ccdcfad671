WITH moments AS (
    SELECT *, lower(trim(username, ' ')) AS account, [title, country, account_status] AS content
    FROM player_profiles
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY platform, account, observed_at)
),
starts AS (
    FROM moments
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY platform, account ORDER BY observed_at)
)
SELECT platform, account, (row_number() OVER history)::INTEGER AS version_number,
       observed_at AS valid_from, lead(observed_at) OVER history AS valid_to,
       title, country, account_status
FROM starts
WINDOW history AS (PARTITION BY platform, account ORDER BY observed_at)

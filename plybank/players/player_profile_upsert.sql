SELECT platform, lower(trim(username, ' ')) AS account, snapshot_id, observed_at,
       min(observed_at) OVER (PARTITION BY platform, account) AS first_observed_at,
       title, country, account_status, bio
FROM player_profiles
QUALIFY row_number() OVER (
    PARTITION BY platform, account ORDER BY observed_at DESC, snapshot_id DESC) = 1

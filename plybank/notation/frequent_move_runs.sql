WITH runs AS (
    SELECT unnest([
        concat_ws(' ', plies[i], plies[i + 1], plies[i + 2], plies[i + 3])
        FOR i IN generate_series(1, len(plies) - 3)
    ]) AS move_run
    FROM games_with_plies
)
SELECT move_run, count(*) AS occurrences
FROM runs
GROUP BY move_run
HAVING count(*) >= (SELECT greatest(count(*) / 10000, 5) FROM runs)

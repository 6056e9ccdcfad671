SELECT game_id,
       CASE WHEN moves IS NOT NULL THEN coalesce(array_to_string(plies, ' '), '') END AS bare_moves,
       len(plies)::INTEGER AS ply_count,
       len([ply FOR ply IN plies IF contains(ply, 'x')])::INTEGER AS captures,
       len([ply FOR ply IN plies IF ply[-1] IN ('+', '#')])::INTEGER AS checks
FROM games_with_plies

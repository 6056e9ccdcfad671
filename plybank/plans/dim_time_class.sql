SELECT DISTINCT sha1(time_class) AS time_class_id, time_class FROM games

SELECT player_id, trim(name_first) AS name_first, name_last, beg_date, end_date FROM people
WHERE trim(name_first) <> ''
QUALIFY count(*) OVER (PARTITION BY trim(name_first)) = 1

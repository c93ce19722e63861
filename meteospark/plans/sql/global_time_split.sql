-- The side of every timed reading, by one 80 percent cutoff for all.
WITH timed AS (SELECT obs_id, last_updated FROM weather_obs WHERE last_updated IS NOT NULL),
cutoff AS (
    SELECT list_sort(list(last_updated))[least(greatest(count(*) * 4 // 5, 1), count(*) - 1) + 1] FROM timed
)
SELECT obs_id, last_updated AS datetime, (FROM cutoff) AS cutoff_datetime,
    if(last_updated < (FROM cutoff), 'train', 'test') AS split
FROM timed

-- Each country's 80 percent cutoff, with the size and span of both sides.
WITH timed AS (
    SELECT country, last_updated FROM weather_obs WHERE country IS NOT NULL AND last_updated IS NOT NULL
),
cutoffs AS (
    SELECT country,
        list_sort(list(last_updated))[least(greatest(count(*) * 4 // 5, 1), count(*) - 1) + 1] AS cutoff
    FROM timed
    GROUP BY country
)
SELECT country, count(*) AS total_rows, cutoff AS cutoff_datetime,
    count(*) FILTER (last_updated < cutoff) AS training_rows,
    count(*) FILTER (last_updated >= cutoff) AS testing_rows,
    min(last_updated) FILTER (last_updated < cutoff) AS training_start,
    max(last_updated) FILTER (last_updated < cutoff) AS training_end,
    max(last_updated) AS testing_end
FROM timed JOIN cutoffs USING (country)
GROUP BY country, cutoff

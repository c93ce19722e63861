-- Every text value with its counts, its status and the slot of its indicator.
WITH sides AS (
    SELECT 'train' AS split, * FROM x_train UNION ALL BY NAME SELECT 'test' AS split, * FROM x_test
),
texts AS (
    SELECT split, row_id, column_name, value
    FROM sides UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        country, location_name, timezone, condition_text, wind_direction, sunrise, sunset, moonrise,
        moonset, moon_phase
    ))
),
modes AS (
    SELECT column_name, value AS most_frequent
    FROM texts
    WHERE split = 'train' AND value IS NOT NULL
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
),
filled_texts AS (
    SELECT split, row_id, column_name, coalesce(value, most_frequent) AS category
    FROM texts LEFT JOIN modes USING (column_name)
),
counts AS (
    SELECT column_name, category,
        count(*) FILTER (split = 'train') AS train_count, count(*) FILTER (split = 'test') AS test_count
    FROM filled_texts
    WHERE category IS NOT NULL
    GROUP BY column_name, category
)
SELECT *,
    CASE WHEN train_count >= 20 THEN 'frequent' WHEN train_count > 0 THEN 'rare' ELSE 'unseen' END AS status,
    CASE status
        WHEN 'frequent' THEN row_number() OVER (PARTITION BY column_name, status ORDER BY category) - 1
        WHEN 'rare' THEN count(*) FILTER (train_count >= 20) OVER (PARTITION BY column_name)
    END AS slot
FROM counts

-- The features of the test rows that are not 0: scaled numbers and the indicators of known texts.
WITH sides AS (
    SELECT 'train' AS split, * FROM x_train UNION ALL BY NAME SELECT 'test' AS split, * FROM x_test
),
numbers AS (
    SELECT split, row_id, column_name, if(isnan(raw), NULL, raw) AS value
    FROM sides UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        COLUMNS(* EXCLUDE (
            split, row_id, datetime, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))
    ))
),
filled_numbers AS (
    SELECT split, row_id, column_name,
        coalesce(value, median(value) FILTER (split = 'train') OVER (PARTITION BY column_name)) AS filled
    FROM numbers
),
scales AS (
    SELECT column_name, if(min(filled) = max(filled), 1, stddev_pop(filled)) AS deviation
    FROM filled_numbers
    WHERE split = 'train'
    GROUP BY column_name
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
SELECT row_id, column_name AS feature, filled / deviation AS feature_value
FROM filled_numbers JOIN scales USING (column_name)
WHERE split = 'test' AND filled / deviation <> 0
UNION ALL
SELECT row_id, column_name || if(train_count >= 20, '=' || category, ':rare'), 1
FROM filled_texts JOIN counts USING (column_name, category)
WHERE split = 'test' AND train_count > 0

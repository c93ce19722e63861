-- Sizes, ratios, columns, time bounds and overlap of a split.
WITH countries AS (
    SELECT country,
        count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
        min(datetime) FILTER (split = 'train') AS train_start,
        max(datetime) FILTER (split = 'train') AS train_end,
        min(datetime) FILTER (split = 'test') AS test_start,
        max(datetime) FILTER (split = 'test') AS test_end
    FROM (SELECT 'train' AS split, * FROM x_train UNION ALL BY NAME SELECT 'test' AS split, * FROM x_test)
    GROUP BY country
),
features AS (SELECT list(column_name) FROM (DESCRIBE x_train) WHERE column_name <> 'row_id')
SELECT coalesce(sum(train_rows), 0)::BIGINT AS training_rows,
    coalesce(sum(test_rows), 0)::BIGINT AS testing_rows,
    0.8::DOUBLE AS requested_train_ratio,
    sum(train_rows) / sum(train_rows + test_rows) AS actual_train_ratio,
    sum(test_rows) / sum(train_rows + test_rows) AS actual_test_ratio,
    len((FROM features)) AS feature_count, (FROM features) AS feature_columns,
    min(train_start) AS training_start, max(train_end) AS training_end,
    min(test_start) AS testing_start, max(test_end) AS testing_end,
    coalesce(max(train_end) >= min(test_start), false) AS timestamp_overlap,
    count(country) FILTER (train_end >= test_start) AS overlapping_countries
FROM countries

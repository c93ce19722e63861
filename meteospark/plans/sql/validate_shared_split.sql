-- Sizes and faults of both sides, for tables that have all their columns.
WITH x AS (
    SELECT split, row_id, count(*) - count(value) AS x_gaps
    FROM (
        SELECT split, row_id, datetime::VARCHAR AS time_text,
            country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase,
            nullif(COLUMNS(* EXCLUDE (
            split, row_id, datetime, country, location_name, timezone, condition_text,
            wind_direction, sunrise, sunset, moonrise, moonset, moon_phase
        ))::VARCHAR, 'nan')
        FROM (SELECT 'train' AS split, * FROM x_train UNION ALL BY NAME SELECT 'test' AS split, * FROM x_test)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (split, row_id))))
    GROUP BY split, row_id
),
y AS (
    SELECT split, row_id,
        (if(isnan(wind_power_proxy), NULL, wind_power_proxy) IS NULL)::INT
            + (if(isnan(solar_power_proxy), NULL, solar_power_proxy) IS NULL)::INT AS y_gaps
    FROM (SELECT 'train' AS split, * FROM y_train UNION ALL BY NAME SELECT 'test' AS split, * FROM y_test)
),
matched AS (SELECT * FROM x FULL JOIN y USING (split, row_id))
SELECT split, count(x_gaps) AS x_rows, count(y_gaps) AS y_rows,
    count(x_gaps) FILTER (y_gaps IS NULL) AS x_unpaired, count(y_gaps) FILTER (x_gaps IS NULL) AS y_unpaired,
    coalesce(sum(x_gaps), 0)::BIGINT AS x_missing_cells, count(*) FILTER (x_gaps > 0) AS x_incomplete_rows,
    coalesce(sum(y_gaps), 0)::BIGINT AS y_missing_cells, 0::BIGINT AS absent_columns,
    x_rows > 0 AND x_unpaired + y_unpaired + x_missing_cells + y_missing_cells = 0 AS passed
FROM (VALUES ('train'), ('test')) sides (split) LEFT JOIN matched USING (split)
GROUP BY split

-- Type and exact counts of every column.
WITH layout AS (
    SELECT column_name, row_number() OVER () AS column_position, column_type FROM (DESCRIBE weather_obs)
),
cells AS (
    SELECT column_name,
        if(column_type = 'DOUBLE', nullif(if(text = '-0.0', '0.0', text), 'nan'), text) AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM weather_obs)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    JOIN layout USING (column_name)
)
SELECT column_name, column_position,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS data_type,
    count(cells.column_name) AS total_rows, count(value) AS present_count,
    total_rows - present_count AS missing_count, count(DISTINCT value) AS distinct_count
FROM layout LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_position, column_type

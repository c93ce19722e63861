-- The columns that have gaps.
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
SELECT column_name, count(*) - count(value) AS missing_count, missing_count / count(*) AS missing_share
FROM cells
GROUP BY column_name
HAVING missing_count > 0

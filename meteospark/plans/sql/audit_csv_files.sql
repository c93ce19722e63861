-- Per file: absent and extra columns, and the numbers of lines with a wrong width or an unreadable time.
WITH lines AS (
    SELECT file_id, line_no,
        CASE WHEN len(regexp_extract_all(line_text, '"')) % 2 = 0 THEN [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)
        ] END AS fields
    FROM csv_lines
),
headers AS (SELECT file_id, fields AS names FROM lines WHERE line_no = 1),
required AS (
    SELECT [
        'country', 'location_name', 'latitude', 'longitude', 'timezone', 'last_updated',
        'temperature_celsius', 'condition_text', 'wind_kph', 'wind_degree', 'wind_direction',
        'pressure_mb', 'precip_mm', 'humidity', 'cloud', 'feels_like_celsius', 'visibility_km',
        'uv_index', 'gust_kph', 'air_quality_Carbon_Monoxide', 'air_quality_Ozone',
        'air_quality_Nitrogen_dioxide', 'air_quality_Sulphur_dioxide', 'air_quality_PM2.5',
        'air_quality_PM10', 'air_quality_us-epa-index', 'air_quality_gb-defra-index', 'sunrise',
        'sunset', 'moonrise', 'moonset', 'moon_phase', 'moon_illumination'
    ] AS wanted
),
checked AS (
    SELECT file_id, coalesce(names, []) AS header, line_no <> 1 AS is_data,
        coalesce(len(fields) = len(names), false) AS fits,
        fields[list_position(names, 'last_updated')] AS time_text,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            AND time_text NOT LIKE '0000%' THEN try_cast(time_text AS TIMESTAMP) END AS parsed_time
    FROM lines LEFT JOIN headers USING (file_id)
),
counted AS (
    SELECT file_id, header, (FROM required) AS wanted,
        count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (is_data AND NOT fits) AS wrong_width_lines,
        count(time_text) FILTER (is_data AND fits AND parsed_time IS NULL) AS bad_time_lines
    FROM checked
    GROUP BY file_id, header
)
SELECT file_id,
    list_sort([name FOR name IN wanted IF NOT list_contains(header, name)]) AS missing_columns,
    list_sort(list_distinct([name FOR name IN header IF NOT list_contains(wanted, name)])) AS extra_columns,
    data_lines, wrong_width_lines, bad_time_lines,
    list_has_all(header, wanted) AND wrong_width_lines + bad_time_lines = 0 AS passed
FROM counted

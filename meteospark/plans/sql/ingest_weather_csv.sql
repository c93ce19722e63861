-- The lines of complete files that have the header's width, a real time and only numbers in measures.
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
arranged AS (
    SELECT file_id, [fields[list_position(names, name)] FOR name IN wanted] AS v
    FROM lines JOIN (SELECT *, (FROM required) AS wanted FROM headers) USING (file_id)
    WHERE line_no <> 1 AND list_has_all(names, wanted) AND len(fields) = len(names)
),
parsed AS (
    SELECT file_id, v, [nullif(try_cast(field AS DOUBLE), 'NaN') FOR field IN v] AS numbers,
        CASE WHEN regexp_full_match(v[6], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            AND v[6] NOT LIKE '0000%' THEN try_cast(v[6] AS TIMESTAMP) END AS last_updated,
        list_select(v, [
            3, 4, 7, 9, 10, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 33
        ]) AS measures
    FROM arranged
)
SELECT file_id,
    nullif(v[1], '') AS country,
    nullif(v[2], '') AS location_name,
    numbers[3] AS latitude,
    numbers[4] AS longitude,
    nullif(v[5], '') AS timezone,
    last_updated,
    numbers[7] AS temperature_celsius,
    nullif(v[8], '') AS condition_text,
    numbers[9] AS wind_kph,
    numbers[10] AS wind_degree,
    nullif(v[11], '') AS wind_direction,
    numbers[12] AS pressure_mb,
    numbers[13] AS precip_mm,
    numbers[14] AS humidity,
    numbers[15] AS cloud,
    numbers[16] AS feels_like_celsius,
    numbers[17] AS visibility_km,
    numbers[18] AS uv_index,
    numbers[19] AS gust_kph,
    numbers[20] AS aq_co,
    numbers[21] AS aq_o3,
    numbers[22] AS aq_no2,
    numbers[23] AS aq_so2,
    numbers[24] AS aq_pm2_5,
    numbers[25] AS aq_pm10,
    numbers[26] AS aq_us_epa_index,
    numbers[27] AS aq_gb_defra_index,
    nullif(v[28], '') AS sunrise,
    nullif(v[29], '') AS sunset,
    nullif(v[30], '') AS moonrise,
    nullif(v[31], '') AS moonset,
    nullif(v[32], '') AS moon_phase,
    numbers[33] AS moon_illumination
FROM parsed
WHERE last_updated IS NOT NULL AND list_bool_and([
    regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|') FOR field IN measures
])

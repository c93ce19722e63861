-- Deliveries, messages and faulty messages per day of receipt.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            AND last_updated NOT LIKE '0000%' THEN try_cast(last_updated AS TIMESTAMP) END AS datetime
    FROM weather_feed
)
SELECT received_at::DATE AS received_date, count(*) AS deliveries, count(DISTINCT feed_id) AS messages,
    count(DISTINCT feed_id) FILTER (country IS NULL OR location_name IS NULL) AS missing_names,
    count(DISTINCT feed_id) FILTER (datetime IS NULL) AS bad_times,
    count(DISTINCT feed_id) FILTER (isnan(wind_kph) IS NOT false AND isnan(wind_mph) IS NOT false)
        AS missing_wind,
    count(DISTINCT feed_id) FILTER (isnan(uv_index + cloud) IS NOT false) AS missing_solar
FROM parsed
GROUP BY received_date

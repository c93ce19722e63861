-- Per reading: the surviving message and the numbers of messages and deliveries.
WITH parsed AS (
    SELECT feed_id, received_at, country, location_name,
        CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            AND last_updated NOT LIKE '0000%' THEN try_cast(last_updated AS TIMESTAMP) END AS datetime
    FROM weather_feed
)
SELECT country, location_name, datetime, max(feed_id) AS feed_id,
    arg_max(received_at, feed_id) AS received_at, min(received_at) AS first_received_at,
    count(DISTINCT feed_id) AS messages, count(*) AS deliveries
FROM parsed
WHERE country IS NOT NULL AND location_name IS NOT NULL AND datetime IS NOT NULL
GROUP BY country, location_name, datetime

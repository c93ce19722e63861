-- Each message's time text, the time that it names, and whether it is readable.
SELECT DISTINCT feed_id, last_updated AS time_text,
    CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
        AND last_updated NOT LIKE '0000%' THEN try_cast(last_updated AS TIMESTAMP) END AS datetime,
    CASE
        WHEN coalesce(last_updated, '') = '' THEN 'missing' WHEN datetime IS NULL THEN 'invalid' ELSE 'ok'
    END AS status
FROM weather_feed

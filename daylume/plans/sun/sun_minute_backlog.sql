-- uses: sun_angle_minutely_load
WITH asked AS (
    SELECT page_id, station_code, page_date, as_minute(page_date || ' ' || page_time) AS moment
    FROM sun_pages WHERE kind = 'minutely'
), minutes AS (
    SELECT station_code, unnest(generate_series(min(moment), max(moment), INTERVAL 1 MINUTE)) AS moment
    FROM asked GROUP BY station_code, page_date
)
SELECT station_code, minute_text(moment) AS minute, count(page_id) AS attempts
FROM minutes
ANTI JOIN (SELECT station_code, as_minute(datetime) AS moment FROM sun_angle_minutely_load) USING (station_code, moment)
LEFT JOIN asked USING (station_code, moment)
GROUP BY 1, 2

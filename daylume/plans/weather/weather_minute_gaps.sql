-- uses: weather_minute_series
WITH all_minutes AS (
    SELECT station_code, date, unnest(range(date, date + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS moment
    FROM (SELECT DISTINCT station_code, left(minute, 10)::TIMESTAMP AS date FROM weather_minute_series)
), missing AS (
    SELECT *, moment - to_minutes(row_number() OVER (PARTITION BY station_code, date ORDER BY moment)) AS run
    FROM all_minutes a ANTI JOIN weather_minute_series w
        ON w.station_code = a.station_code AND w.minute = minute_text(moment)
)
SELECT station_code, min(minute_text(moment)) AS first_minute, max(minute_text(moment)) AS last_minute,
    count(*)::INT AS minutes
FROM missing GROUP BY station_code, date, run

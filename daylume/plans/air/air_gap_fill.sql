-- uses: air_hourly_series
WITH observed AS (
    SELECT station_code, as_hour(datehour) AS hour, pm10, lead(pm10) OVER later AS next_pm10,
        date_diff('hour', hour, lead(hour) OVER later) AS span
    FROM air_hourly_series WHERE pm10 IS NOT NULL WINDOW later AS (PARTITION BY station_code ORDER BY datehour)
), steps AS (
    SELECT *, unnest(range(if(span <= 4, span, 1))) AS step FROM observed
)
SELECT station_code, strftime(hour + to_hours(step), '%Y-%m-%d %H') AS datehour,
    if(step = 0, pm10, pm10 + (next_pm10 - pm10) * step / span) AS pm10, step > 0 AS filled
FROM steps

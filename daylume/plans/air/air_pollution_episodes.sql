-- uses: air_hourly_series
WITH bad AS (
    SELECT *, as_hour(datehour) - to_hours(row_number() OVER (PARTITION BY station_code ORDER BY datehour)) AS run
    FROM air_hourly_series WHERE pm10 > 80
)
SELECT station_code, min(datehour) AS first_datehour, max(datehour) AS last_datehour, count(*) AS hours,
    avg(pm10) AS mean_pm10, max(pm10) AS peak_pm10, first(datehour ORDER BY pm10 DESC, datehour) AS peak_datehour
FROM bad GROUP BY station_code, run HAVING count(*) >= 3

-- uses: air_hourly_series
WITH days AS (
    SELECT station_code, strftime(as_hour(datehour) - INTERVAL 1 HOUR, '%Y-%m-%d') AS date,
        count(pm10)::INT AS pm10_hours, count(pm25)::INT AS pm25_hours,
        if(pm10_hours >= 18, avg(pm10), NULL) AS pm10_mean, if(pm25_hours >= 18, avg(pm25), NULL) AS pm25_mean,
        max(pm10) AS pm10_max, max(pm25) AS pm25_max
    FROM air_hourly_series GROUP BY 1, 2
)
SELECT *, pm10_level_of(pm10_mean) AS pm10_level, pm25_level_of(pm25_mean) AS pm25_level FROM days

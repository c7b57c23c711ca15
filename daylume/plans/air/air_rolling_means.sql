-- uses: air_hourly_series
SELECT station_code, datehour,
    if(count(pm10) OVER a_day >= 18, avg(pm10) OVER a_day, NULL) AS pm10_24h,
    if(count(pm25) OVER a_day >= 18, avg(pm25) OVER a_day, NULL) AS pm25_24h,
    if(count(o3) OVER eight_hours >= 6, avg(o3) OVER eight_hours, NULL) AS o3_8h
FROM air_hourly_series
WINDOW a_day AS (PARTITION BY station_code ORDER BY as_hour(datehour) RANGE INTERVAL 23 HOURS PRECEDING),
    eight_hours AS (PARTITION BY station_code ORDER BY as_hour(datehour) RANGE INTERVAL 7 HOURS PRECEDING)

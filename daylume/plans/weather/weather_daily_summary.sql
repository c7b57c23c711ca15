-- uses: weather_minute_series
SELECT station_code, left(minute, 10) AS date, count(*) AS minutes, min(temperature) AS min_temperature,
    avg(temperature) AS mean_temperature, max(temperature) AS max_temperature,
    first(minute ORDER BY temperature DESC, minute) FILTER (temperature IS NOT NULL) AS warmest_minute,
    avg(humidity) AS mean_humidity, max(wind_speed) AS max_wind_speed, arg_max(accum_precipitation, minute) AS rain_mm,
    arg_max(solar_radiation, minute) AS solar_mj, arg_max(solar_rad_time, minute) / 3600 AS sunshine_hours
FROM weather_minute_series GROUP BY 1, 2

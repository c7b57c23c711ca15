-- uses: weather_numbers
SELECT station_code, datetime AS minute,
    max(temperature) FILTER (temperature BETWEEN -60 AND 60) AS temperature,
    max(accum_precipitation) FILTER (accum_precipitation BETWEEN 0 AND 100000) AS accum_precipitation,
    max(wind_dir) FILTER (wind_dir BETWEEN 0 AND 360) AS wind_dir,
    max(wind_speed) FILTER (wind_speed BETWEEN 0 AND 100000) AS wind_speed,
    max(local_air_pressure) FILTER (local_air_pressure BETWEEN 0 AND 100000) AS local_air_pressure,
    max(sea_air_pressure) FILTER (sea_air_pressure BETWEEN 0 AND 100000) AS sea_air_pressure,
    max(humidity) FILTER (humidity BETWEEN 0 AND 100) AS humidity,
    max(solar_radiation) FILTER (solar_radiation BETWEEN 0 AND 100000) AS solar_radiation,
    max(solar_rad_time) FILTER (solar_rad_time BETWEEN 0 AND 100000) AS solar_rad_time
FROM weather_numbers WHERE station_code IS NOT NULL AND as_minute(datetime) IS NOT NULL GROUP BY 1, 2

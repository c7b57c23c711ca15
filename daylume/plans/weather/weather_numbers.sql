-- Every weather row with its measures as numbers, and their original texts as a list.
SELECT station_code, datetime, as_number(temperature) AS temperature,
    as_number(accum_precipitation) AS accum_precipitation, as_number(wind_dir) AS wind_dir,
    as_number(wind_speed) AS wind_speed, as_number(local_air_pressure) AS local_air_pressure,
    as_number(sea_air_pressure) AS sea_air_pressure, as_number(humidity) AS humidity,
    as_number(solar_radiation) AS solar_radiation, as_number(solar_rad_time) AS solar_rad_time,
    [w.temperature, w.accum_precipitation, w.wind_dir, w.wind_speed, w.local_air_pressure, w.sea_air_pressure,
        w.humidity, w.solar_radiation, w.solar_rad_time] AS texts
FROM weather_minutes w

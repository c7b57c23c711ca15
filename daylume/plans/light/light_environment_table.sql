-- uses: spectral_minute_series, measurement_sun_position, weather_minute_series, air_hourly_series, sky_hours
WITH recent_weather AS (
    SELECT m.station_code, m.minute, w.minute AS weather_minute, temperature, humidity
    FROM spectral_minute_series m
    ASOF JOIN weather_minute_series w ON w.station_code = m.station_code AND w.minute <= m.minute
    WHERE date_diff('minute', as_minute(w.minute), as_minute(m.minute)) <= 10
)
SELECT m.station_code, m.minute, illum, cct, swr, uvi, solar_zenith, weather_minute, temperature, humidity,
    pm10, pm25, sky, season_of(m.minute) AS season, is_clear_day(m.minute) AS clean_day
FROM spectral_minute_series m
JOIN measurement_sun_position USING (station_code, minute)
LEFT JOIN recent_weather USING (station_code, minute)
LEFT JOIN air_hourly_series a ON a.station_code = m.station_code
    AND a.datehour = strftime(as_minute(m.minute) + INTERVAL 1 HOUR, '%Y-%m-%d %H')
LEFT JOIN sky_hours s ON s.station_code = m.station_code AND s.datehour = left(m.minute, 13)

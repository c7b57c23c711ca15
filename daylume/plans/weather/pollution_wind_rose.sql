-- uses: weather_minute_series, air_hourly_series
SELECT w.station_code,
    if(wind_speed < 0.5, 'calm',
        ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][floor((wind_dir + 22.5) / 45)::INT + 1]) AS sector,
    count(*) AS minutes, count(*) / sum(count(*)) OVER (PARTITION BY w.station_code) AS share,
    avg(pm10) AS mean_pm10, count(*) FILTER (pm10 > 80) AS bad_minutes
FROM weather_minute_series w JOIN air_hourly_series a
    ON a.station_code = w.station_code AND datehour = strftime(as_minute(minute) + INTERVAL 1 HOUR, '%Y-%m-%d %H')
WHERE wind_dir IS NOT NULL AND wind_speed IS NOT NULL AND pm10 IS NOT NULL GROUP BY 1, 2

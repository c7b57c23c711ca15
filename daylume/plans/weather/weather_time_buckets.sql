-- uses: weather_minute_series
SELECT station_code, width, printf('%s%02d', left(minute, 14), right(minute, 2)::INT // width * width) AS slot,
    count(*) AS minutes, avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity,
    max(wind_speed) AS max_wind_speed
FROM (SELECT *, unnest([10, 30]) AS width FROM weather_minute_series) GROUP BY ALL

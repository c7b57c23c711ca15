-- uses: air_best_known_merge, weather_minute_series, uv_hours, stream_uvi_upsert, sky_hours
WITH ends AS (
    SELECT *, as_hour(datehour) - INTERVAL 1 HOUR AS start FROM air_best_known_merge
), air AS (
    SELECT station_code, hour_text(start) AS datehour, pm10, pm25, o3, source AS air_source FROM ends
), weather AS (
    SELECT station_code, left(minute, 13) AS datehour, avg(temperature) AS temperature, avg(humidity) AS humidity,
        avg(wind_speed) AS wind_speed, count(*) AS weather_rows
    FROM weather_minute_series GROUP BY ALL
), published AS (
    SELECT station_code, left(minute, 13) AS datehour, avg(uvi) AS uvi FROM stream_uvi_upsert GROUP BY ALL
)
SELECT station_code, datehour, pm10, pm25, o3, air_source, temperature, humidity, wind_speed,
    coalesce(weather_rows, 0) AS weather_rows, uva AS sum_uva, uvb AS sum_uvb, uvi, sky
FROM air FULL JOIN weather USING (station_code, datehour) FULL JOIN uv_hours USING (station_code, datehour)
    FULL JOIN published USING (station_code, datehour) FULL JOIN sky_hours USING (station_code, datehour)
WHERE station_code IS NOT NULL
    AND coalesce(pm10, pm25, o3, temperature, humidity, wind_speed, uva, uvb, uvi, sky) IS NOT NULL

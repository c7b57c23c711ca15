-- uses: provisional_air, air_hourly_series
SELECT station_code, datehour, 'final' AS source, so2, co, o3, no2, pm10, pm25 FROM air_hourly_series
UNION ALL
SELECT station_code, datehour, 'realtime', so2, co, o3, no2, pm10, pm25
FROM provisional_air ANTI JOIN air_hourly_series USING (station_code, datehour)

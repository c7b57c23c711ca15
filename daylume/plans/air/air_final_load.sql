SELECT location || ' ' || station_name AS location, station_code, hour_text(ended_at) AS datetime,
    nullif(COLUMNS(['so2', 'co', 'o3', 'no2', 'pm10', 'pm25']), 'NaN'::DOUBLE), address
FROM (SELECT *, as_hour_ending(datetime::TEXT) AS ended_at FROM air_hourly) WHERE ended_at IS NOT NULL

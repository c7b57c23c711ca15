SELECT station_code, datetime, pm10_level_of(pm10) % 4 AS pm10_grade, pm25_level_of(pm25) % 4 AS pm25_grade,
    if(pm10 >= 0, pm10_level_of(pm10), NULL) AS pm10_level, if(pm25 >= 0, pm25_level_of(pm25), NULL) AS pm25_level
FROM (SELECT station_code, datetime, nullif(COLUMNS(['pm10', 'pm25']), 'NaN'::DOUBLE) FROM air_hourly)

-- uses: weather_numbers
SELECT station_code::TEXT AS station_text, * EXCLUDE (station_code, solar_rad_time, texts),
    try_cast(as_integer(texts[9]) AS INT) AS solar_rad_time, try_cast(trunc(temperature) AS INT) AS whole_degrees,
    len([raw FOR raw IN texts IF raw IS NOT NULL AND as_number(raw) IS NULL])::INT AS non_numbers
FROM weather_numbers

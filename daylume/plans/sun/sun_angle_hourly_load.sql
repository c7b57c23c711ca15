-- uses: sun_table_rows
SELECT page_id, station_code, page_date || ' ' || cells[1] AS datetime,
    azimuth, altitude, solar_zenith, right_asc, left_asc, signed_altitude
FROM sun_table_rows WHERE kind = 'hourly' AND len(cells) = 5 AND as_hour(datetime) IS NOT NULL

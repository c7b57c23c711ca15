-- uses: sun_table_rows
SELECT page_id, station_code, page_date || ' ' || page_time AS datetime,
    azimuth, altitude, solar_zenith, right_asc, left_asc, signed_altitude
FROM sun_table_rows WHERE kind = 'minutely' AND row_no = 1 AND len(cells) = 4 AND as_minute(datetime) IS NOT NULL

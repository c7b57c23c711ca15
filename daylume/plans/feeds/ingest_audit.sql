-- uses: air_export_rows, uv_readings, sky_cover_load, air_realtime_backfill, uvi_daily_load, forecast_logger
-- uses: sun_riseset_load, sun_angle_hourly_load, sun_angle_minutely_load
WITH weather_lines AS (
    -- DuckDB cannot decode EUC-KR. Bytes outside ASCII appear as escapes, which is enough to count fields and
    -- to tell the header from its UTF-8 form.
    SELECT file_path, unnest(string_split(content::TEXT, '\x0A')[2:]) AS line
    FROM export_files WHERE kind = 'weather' AND content::TEXT ^@ '\xC1\xF6\xC1\xA1,'
), outputs AS (
    SELECT 'weather_csv_load' AS job, file_path AS id FROM weather_lines
    WHERE len(string_split(regexp_replace(line, '\\x22.*?\\x22', '', 'g'), ',')) = 11
    UNION ALL SELECT 'air_final_files_load', file_path FROM air_export_rows
    UNION ALL SELECT 'uv_yearly_load', file_path FROM uv_readings
    UNION ALL SELECT 'sky_cover_load', file_path FROM sky_cover_load
    UNION ALL SELECT 'air_realtime_backfill', reply_id::TEXT FROM air_realtime_backfill
    UNION ALL SELECT 'uvi_daily_load', reply_id::TEXT FROM uvi_daily_load
    UNION ALL SELECT 'forecast_logger', reply_id::TEXT FROM forecast_logger
    UNION ALL SELECT 'sun_riseset_load', page_id::TEXT FROM sun_riseset_load
    UNION ALL SELECT 'sun_angle_hourly_load', page_id::TEXT FROM sun_angle_hourly_load
    UNION ALL SELECT 'sun_angle_minutely_load', page_id::TEXT FROM sun_angle_minutely_load
), arrivals AS (
    SELECT CASE kind WHEN 'weather' THEN 'weather_csv_load' WHEN 'air' THEN 'air_final_files_load'
            WHEN 'uv' THEN 'uv_yearly_load' WHEN 'sky' THEN 'sky_cover_load' END AS job,
        file_path AS id, landed_at AS arrived_at, content IS NULL AS is_null
    FROM export_files
    UNION ALL
    SELECT CASE feed WHEN 'air' THEN 'air_realtime_backfill' WHEN 'uvi' THEN 'uvi_daily_load'
            WHEN 'forecast' THEN 'forecast_logger' END, reply_id::TEXT, fetched_at, payload IS NULL
    FROM api_replies
    UNION ALL
    SELECT CASE kind WHEN 'riseset' THEN 'sun_riseset_load' WHEN 'hourly' THEN 'sun_angle_hourly_load'
            WHEN 'minutely' THEN 'sun_angle_minutely_load' END, page_id::TEXT, fetched_at, html IS NULL
    FROM sun_pages
)
SELECT job, strftime(local_time(arrived_at), '%Y-%m') AS year_month, count(*) AS inputs,
    count(*) FILTER (is_null) AS null_inputs, count(*) - count(given) AS barren_inputs,
    coalesce(sum(given), 0)::BIGINT AS rows_out
FROM arrivals LEFT JOIN (SELECT job, id, count(*) AS given FROM outputs GROUP BY ALL) USING (job, id)
WHERE job IS NOT NULL GROUP BY 1, 2

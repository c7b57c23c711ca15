-- uses: measurements
SELECT file_path, station_code, minute_text(measured_at) AS minute,
    strftime(time_bucket(INTERVAL 10 MINUTE, measured_at), '%H:%M') AS slot_10min,
    strftime(time_bucket(INTERVAL 30 MINUTE, measured_at), '%H:%M') AS slot_30min,
    hour(measured_at)::INT AS hour, hour_text(measured_at) AS datehour, season_of(datetime) AS season
FROM measurements WHERE timed

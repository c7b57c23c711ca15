-- uses: measurements, spectral_summary
SELECT m.station_code, strftime(time_bucket(INTERVAL 30 MINUTE, measured_at), '%Y-%m-%d %H:%M') AS slot,
    count(*) AS files, avg(illum) AS mean_illum, avg(cct) AS mean_cct, avg(swr) AS mean_swr, avg(uvi) AS mean_uvi,
    max(uvi) AS max_uvi
FROM measurements m JOIN spectral_summary USING (file_path) WHERE timed AND has_points GROUP BY 1, 2

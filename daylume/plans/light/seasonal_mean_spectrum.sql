-- uses: spectral_minute_series, spectrum_resample
SELECT season_of(minute) AS season, is_clear_day(minute) AS clean_day, wl, count(*) AS spectra, avg(ird) AS mean_ird,
    stddev_samp(ird) AS sd_ird, max(ird) AS max_ird
FROM spectral_minute_series JOIN spectrum_resample USING (file_path) GROUP BY 1, 2, 3

-- uses: spectral_minute_series
SELECT season_of(minute) AS season, minute[12:15] || '0' AS slot, count(*) AS minutes,
    count(DISTINCT left(minute, 10)) AS days, avg(illum) AS mean_illum, median(cct) AS median_cct,
    avg(swr) AS mean_swr, avg(uvi) AS mean_uvi
FROM spectral_minute_series WHERE is_clear_day(minute) = 1 GROUP BY 1, 2

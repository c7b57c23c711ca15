-- uses: spectral_minute_series
SELECT station_code, left(minute, 10) AS date, count(*) AS minutes,
    60 * sum(tuv) AS tuv_dose, 60 * sum(uva) AS uva_dose, 60 * sum(uvb) AS uvb_dose,
    60 * sum(euv) AS euv_dose, 60 * sum(duv) AS duv_dose, 60 * sum(auv) AS auv_dose,
    max(uvi) AS peak_uvi, first(minute ORDER BY uvi DESC, minute) AS peak_minute
FROM spectral_minute_series GROUP BY 1, 2

-- uses: spectral_minute_series, stream_uvi_upsert
WITH slots AS (
    SELECT station_code, left(minute, 15) || '0' AS minute, avg(uvi) AS own FROM spectral_minute_series GROUP BY 1, 2
)
SELECT station_code, left(minute, 10) AS date, count(*) AS pairs, avg(own) AS mean_own, avg(uvi) AS mean_published,
    sqrt(avg((own - uvi) ** 2)) AS rmse, sum(uvi) / nullif(sum(own), 0) AS gain
FROM slots JOIN stream_uvi_upsert USING (station_code, minute) GROUP BY 1, 2

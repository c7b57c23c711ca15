-- uses: spectral_minute_series
WITH doses AS (
    SELECT station_code, minute, left(minute, 10) AS date, 60 * greatest(euv, 0) AS dose FROM spectral_minute_series
), stays AS (
    SELECT station_code, a.minute, b.minute AS until,
        sum(b.dose) OVER (PARTITION BY station_code, a.minute ORDER BY b.minute) AS received
    FROM doses a JOIN doses b USING (station_code, date) WHERE b.minute >= a.minute
)
SELECT station_code, minute, sum(dose) OVER (PARTITION BY station_code, date ORDER BY minute) AS dose_so_far,
    limit_minute
FROM doses
LEFT JOIN (SELECT station_code, minute, min(until) AS limit_minute FROM stays WHERE received >= 100 GROUP BY ALL)
    USING (station_code, minute)

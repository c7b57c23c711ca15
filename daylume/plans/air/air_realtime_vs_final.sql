-- uses: provisional_air, air_hourly_series
WITH errors AS (
    SELECT station_code, unnest(['pm10', 'pm25']) AS pollutant, unnest([p.pm10 - c.pm10, p.pm25 - c.pm25]) AS error
    FROM provisional_air p JOIN air_hourly_series c USING (station_code, datehour)
)
SELECT station_code, pollutant, count(*) AS pairs, count(*) FILTER (error <> 0) AS changed, avg(error) AS bias,
    avg(abs(error)) AS mae, max(abs(error)) AS max_error
FROM errors WHERE error IS NOT NULL GROUP BY ALL

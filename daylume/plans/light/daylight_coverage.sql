-- uses: sun_riseset_csv_dataset, spectral_minute_series
WITH daylight AS (
    SELECT station_code, datetime AS date, unnest(generate_series(
        as_minute(datetime || ' ' || rise), as_minute(datetime || ' ' || "set"), INTERVAL 1 MINUTE
    )) AS moment
    FROM sun_riseset_csv_dataset
), marked AS (
    SELECT d.*, m.minute, count(m.minute) OVER (PARTITION BY d.station_code, date ORDER BY moment) AS run
    FROM daylight d
    LEFT JOIN spectral_minute_series m ON m.station_code = d.station_code AND m.minute = minute_text(moment)
), runs AS (
    SELECT station_code, date, count(*) AS total, count(minute) AS measured FROM marked GROUP BY station_code, date, run
), whole_days AS (
    SELECT station_code, left(minute, 10) AS date, count(*) AS all_day FROM spectral_minute_series GROUP BY ALL
)
SELECT station_code, date, sum(total)::INT AS daylight_minutes, sum(measured)::INT AS measured_minutes,
    measured_minutes / daylight_minutes AS coverage, max(total - measured)::INT AS longest_gap,
    (coalesce(all_day, 0) - measured_minutes)::INT AS dark_minutes
FROM runs LEFT JOIN whole_days USING (station_code, date) GROUP BY station_code, date, all_day

-- uses: sun_riseset_load
WITH pages AS (
    SELECT page_id, station_code, page_date::TEXT AS date FROM sun_pages WHERE kind = 'riseset'
), days AS (
    SELECT station_code, unnest(range(DATE '2017-01-01', DATE '2021-01-01', INTERVAL 1 DAY))::DATE::TEXT AS date
    FROM (SELECT DISTINCT station_code FROM pages)
)
SELECT station_code, date, count(page_id) AS attempts
FROM days ANTI JOIN sun_riseset_load USING (station_code, date) LEFT JOIN pages USING (station_code, date) GROUP BY ALL

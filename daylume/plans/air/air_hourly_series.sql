WITH latest_issue AS (
    SELECT station_code, strftime(as_hour_ending(datetime::TEXT), '%Y-%m-%d %H') AS datehour, location,
        so2, co, o3, no2, pm10, pm25
    FROM air_hourly WHERE station_code IS NOT NULL AND datehour IS NOT NULL
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY station_code, datehour)
)
SELECT station_code, datehour, max(location) AS location,
    max(so2) FILTER (so2 >= 0 AND isfinite(so2)) AS so2, max(co) FILTER (co >= 0 AND isfinite(co)) AS co,
    max(o3) FILTER (o3 >= 0 AND isfinite(o3)) AS o3, max(no2) FILTER (no2 >= 0 AND isfinite(no2)) AS no2,
    max(pm10) FILTER (pm10 >= 0 AND isfinite(pm10)) AS pm10, max(pm25) FILTER (pm25 >= 0 AND isfinite(pm25)) AS pm25
FROM latest_issue GROUP BY station_code, datehour

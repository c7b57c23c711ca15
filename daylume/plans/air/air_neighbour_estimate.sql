-- uses: air_hourly_series, nearest_stations
SELECT own.station_code, own.datehour, own.pm10, count(other.pm10)::INT AS neighbours,
    weighted_avg(other.pm10, 1 / greatest(km, 0.1) ** 2) AS estimate, own.pm10 / nullif(estimate, 0) AS ratio
FROM air_hourly_series own
LEFT JOIN nearest_stations USING (station_code)
LEFT JOIN air_hourly_series other ON other.station_code = neighbour_code AND other.datehour = own.datehour
GROUP BY 1, 2, 3

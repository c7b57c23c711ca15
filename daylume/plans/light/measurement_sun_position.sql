-- uses: spectral_minute_series, sun_angle_minutely_load, sun_angle_hourly_load
WITH positions AS (
    SELECT station_code, datetime, first(signed_altitude ORDER BY page_id DESC, signed_altitude DESC) AS height
    FROM (SELECT * FROM sun_angle_minutely_load UNION ALL SELECT * FROM sun_angle_hourly_load) GROUP BY 1, 2
), found AS (
    SELECT m.station_code, minute, exact.height AS exact,
        if(right(minute, 2) = '00', own.height,
            own.height + (later.height - own.height) * right(minute, 2)::INT / 60) AS interpolated
    FROM spectral_minute_series m
    LEFT JOIN positions exact ON exact.station_code = m.station_code AND exact.datetime = minute
    LEFT JOIN positions own ON own.station_code = m.station_code AND own.datetime = left(minute, 13)
    LEFT JOIN positions later ON later.station_code = m.station_code
        AND later.datetime = strftime(as_minute(minute) + INTERVAL 1 HOUR, '%Y-%m-%d %H')
)
SELECT station_code, minute,
    CASE WHEN exact IS NOT NULL THEN 'minutely' WHEN interpolated IS NOT NULL THEN 'hourly' ELSE 'none' END AS source,
    coalesce(exact, interpolated) AS altitude, 90 - altitude AS solar_zenith
FROM found

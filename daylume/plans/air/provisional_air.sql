-- The newest realtime statement about each station and hour, as numbers.
-- uses: air_realtime_backfill
WITH newest AS (
    SELECT b.station_code, datehour, as_number(so2) AS so2, as_number(co) AS co, as_number(o3) AS o3,
        as_number(no2) AS no2, as_number(pm10) AS pm10, as_number(pm25) AS pm25
    FROM air_realtime_backfill b JOIN api_replies USING (reply_id)
    QUALIFY row_number() OVER (
        PARTITION BY b.station_code, datehour ORDER BY fetched_at DESC, reply_id DESC, position
    ) = 1
)
SELECT station_code, datehour, if(so2 >= 0, so2, NULL) AS so2, if(co >= 0, co, NULL) AS co,
    if(o3 >= 0, o3, NULL) AS o3, if(no2 >= 0, no2, NULL) AS no2,
    if(pm10 >= 0, pm10, NULL) AS pm10, if(pm25 >= 0, pm25, NULL) AS pm25
FROM newest

-- uses: air_realtime_backfill
WITH home AS (
    SELECT * FROM stations ORDER BY station_code LIMIT 1
), chosen AS (
    SELECT 'name' AS selector, * FROM stations WHERE station_name = (SELECT station_name FROM home)
    UNION ALL SELECT 'group', * FROM stations WHERE location = (SELECT location FROM home)
    UNION ALL SELECT 'all', * FROM stations
), latest AS (
    SELECT b.* FROM air_realtime_backfill b JOIN api_replies USING (reply_id)
    QUALIFY row_number() OVER (
        PARTITION BY b.station_code ORDER BY datehour DESC, fetched_at DESC, reply_id DESC, position
    ) = 1
)
SELECT selector, station_code, station_name, datehour, pm10, pm25 FROM chosen LEFT JOIN latest USING (station_code)

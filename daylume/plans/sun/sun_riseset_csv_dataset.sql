-- uses: sun_riseset_load
SELECT s.station_code, date AS datetime, rise, culmination, "set"
FROM sun_riseset_load s JOIN sun_pages USING (page_id)
QUALIFY row_number() OVER (PARTITION BY s.station_code, date ORDER BY fetched_at DESC, page_id DESC) = 1

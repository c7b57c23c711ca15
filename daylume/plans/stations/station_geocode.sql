WITH newest AS (
    SELECT address, json_extract(try_cast(payload AS JSON), '$.documents') AS listed
    FROM geocode_replies WHERE json_type(listed) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, geocode_id DESC) = 1
), chosen AS (
    SELECT address, listed ->> '$[0].road_address' AS road, coalesce(road, listed ->> '$[0].address')::JSON AS point,
        as_number(point ->> 'y') AS y, as_number(point ->> 'x') AS x,
        CASE WHEN json_array_length(listed) = 0 THEN 'not_found' WHEN x IS NULL OR y IS NULL THEN NULL
            WHEN road IS NULL THEN 'lot' ELSE 'road' END AS found
    FROM newest
)
SELECT location, station_code, address, if(found = 'not_found', 0, y) AS lat, if(found = 'not_found', 0, x) AS lon,
    coalesce(found, 'none') AS source
FROM stations LEFT JOIN (SELECT * FROM chosen WHERE found IS NOT NULL) USING (address)

-- The plain statement, which compares every station with every other. The query itself searches a grid.
-- uses: station_geocode
WITH located AS (
    SELECT * FROM station_geocode WHERE source IN ('road', 'lot')
), closest AS (
    SELECT a.station_code, min({
        km: 2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)),
        code: b.station_code
    }, 3) AS three
    FROM located a JOIN located b ON a.station_code <> b.station_code GROUP BY 1
)
SELECT station_code, generate_subscripts(three, 1)::INT AS place, unnest(three).code AS neighbour_code,
    unnest(three).km AS km
FROM closest

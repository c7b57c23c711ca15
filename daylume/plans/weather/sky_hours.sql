-- The heaviest known cover of each station and hour.
-- uses: sky_cover_load
SELECT station_code, datehour, max(sky) AS sky FROM sky_cover_load WHERE sky BETWEEN 1 AND 4 GROUP BY ALL

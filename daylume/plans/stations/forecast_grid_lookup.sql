WITH entries AS (
    SELECT * FROM grid_codes
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY tier, place_name, if(tier = 'top', '', parent_code))
), found AS (
    SELECT station_code, try_cast(as_integer(leaf.x) AS INT) AS x, try_cast(as_integer(leaf.y) AS INT) AS y
    FROM (SELECT station_code, regexp_extract_all(address, '[^ \t\r\n]+') AS words FROM stations)
    LEFT JOIN entries top ON top.tier = 'top' AND top.place_name = words[1]
    LEFT JOIN entries mdl ON mdl.tier = 'mdl' AND mdl.place_name = words[2] AND mdl.parent_code = top.code
    LEFT JOIN entries leaf ON leaf.tier = 'leaf' AND leaf.place_name = words[3] AND leaf.parent_code = mdl.code
)
SELECT station_code, if(matched, x, 63) AS nx, if(matched, y, 111) AS ny, matched
FROM (SELECT *, x IS NOT NULL AND y IS NOT NULL AS matched FROM found)

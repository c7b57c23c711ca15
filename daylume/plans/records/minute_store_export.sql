WITH cells AS (
    SELECT station_code, rowkey, family, qualifier, arg_max(cell_value, written_at) AS value,
        max(written_at) = max(max(written_at)) OVER (PARTITION BY station_code, rowkey, family) AS in_last_put
    FROM minute_cells GROUP BY station_code, rowkey, family, qualifier
), minutes AS (
    SELECT station_code, rowkey, list({'family': family, 'entry': (qualifier, value)}) AS entries,
        count(*) FILTER (family = 'sp_ird' AND NOT in_last_put) AS leftovers,
        max(as_number(value)) FILTER (family = 'uv' AND qualifier = 'uvi') AS stored_uvi
    FROM cells GROUP BY ALL
), points AS (
    SELECT station_code, rowkey, as_number(qualifier) AS wl, as_number(value) AS ird, ird * CASE
        WHEN floor(wl) BETWEEN 250 AND 298 THEN 1 WHEN floor(wl) BETWEEN 299 AND 328 THEN pow(10, 0.094 * (298 - wl))
        WHEN floor(wl) BETWEEN 329 AND 400 THEN pow(10, 0.015 * (140 - wl)) ELSE 0 END AS height
    FROM cells WHERE family = 'sp_ird' AND in_last_put AND wl IS NOT NULL AND ird IS NOT NULL
    QUALIFY qualifier = max(qualifier) OVER (PARTITION BY station_code, rowkey, wl)
), steps AS (
    SELECT *, if(lead(wl, 2) OVER up IS NOT NULL AND ird >= 0 AND lead(ird) OVER up >= 0 AND wl >= 280 AND wl < 400,
        (lead(wl) OVER up - wl) * (height + lead(height) OVER up) / 2, 0) AS area
    FROM points WINDOW up AS (PARTITION BY station_code, rowkey ORDER BY wl)
), spectra AS (
    SELECT station_code, rowkey, list({'wl': wl, 'ird': ird} ORDER BY wl) AS spectrum, 40 * sum(area) AS uvi
    FROM steps GROUP BY ALL
)
SELECT station_code, rowkey,
    map_from_entries([e.entry FOR e IN entries IF e.family = 'measurement_conditions']) AS measurement_conditions,
    map_from_entries([e.entry FOR e IN entries IF e.family = 'results']) AS results,
    map_from_entries([e.entry FOR e IN entries IF e.family = 'general_information']) AS general_information,
    map_from_entries([e.entry FOR e IN entries IF e.family = 'uv']) AS uv,
    coalesce(spectrum, []) AS spectrum, leftovers, stored_uvi, uvi
FROM minutes LEFT JOIN spectra USING (station_code, rowkey)

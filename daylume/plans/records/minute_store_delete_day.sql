SELECT * FROM minute_cells
ANTI JOIN (
    SELECT station_code, rowkey, family FROM minute_cells
    WHERE family = 'sp_ird' AND regexp_full_match(rowkey, '2018-11-20 ([01]\d|2[0-3])[0-5]\d')
    GROUP BY ALL HAVING count(DISTINCT qualifier) > 2000
) USING (station_code, rowkey, family)

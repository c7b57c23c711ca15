-- uses: measurements, measurement_cells
WITH winners AS (
    SELECT station_code, strftime(measured_at, '%Y-%m-%d %H%M') AS rowkey,
        first(file_path ORDER BY landed_at DESC, file_path DESC) AS file_path
    FROM measurements WHERE timed GROUP BY 1, 2
), versions AS (
    SELECT *, false AS from_file FROM minute_cells
    UNION ALL
    SELECT station_code, rowkey, family, key, value, NULL, true FROM winners JOIN measurement_cells USING (file_path)
)
SELECT station_code, rowkey, family, qualifier, as_number(cell_value) AS number_value,
    if(number_value IS NULL, cell_value, NULL) AS text_value, from_file
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY station_code, rowkey, family, qualifier ORDER BY from_file DESC, written_at DESC
) = 1

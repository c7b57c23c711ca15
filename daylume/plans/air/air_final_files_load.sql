-- uses: air_export_rows
SELECT * EXCLUDE (file_path) FROM air_export_rows

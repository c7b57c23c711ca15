-- uses: portable_spectrum_parse, spectro_file_parse
WITH spectra AS (
    SELECT true AS is_portable, file_path, station_code, datetime, spectrum FROM portable_spectrum_parse
    UNION ALL
    SELECT false, file_path, station_code, datetime, spectrum FROM spectro_file_parse WHERE timed AND len(spectrum) > 0
), integrated AS (
    SELECT is_portable, file_path, station_code, epoch(try_cast(datetime AS TIMESTAMP)) AS second,
        CASE WHEN len(spectrum) > 0 THEN coalesce(list_sum([
            (spectrum[i + 1].wl - spectrum[i].wl) * (spectrum[i].ird + spectrum[i + 1].ird) / 2
            FOR i IN range(1, len(spectrum) - 1)
            IF spectrum[i].wl >= 380 AND spectrum[i].wl < 780 AND spectrum[i].ird >= 0 AND spectrum[i + 1].ird >= 0
        ]), 0) END AS visible
    FROM spectra
)
SELECT p.file_path, m.file_path AS main_path, (m.second - p.second)::INT AS offset_seconds,
    p.visible AS portable_vis, m.visible AS main_vis, p.visible / nullif(m.visible, 0) AS ratio
FROM integrated p
LEFT JOIN integrated m ON NOT m.is_portable AND m.station_code = p.station_code AND abs(m.second - p.second) <= 120
WHERE p.is_portable
QUALIFY row_number() OVER (PARTITION BY p.file_path ORDER BY abs(offset_seconds), offset_seconds, main_path DESC) = 1

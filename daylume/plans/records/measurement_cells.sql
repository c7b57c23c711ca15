-- Every attribute, derived value and point of each measurement, by family. Derived values replace namesakes.
-- uses: spectro_attributes, spectro_points, spectral_summary
WITH derived AS (
    UNPIVOT (SELECT * EXCLUDE (station_code, datetime, illum, cct) FROM spectral_summary)
    ON COLUMNS(* EXCLUDE (file_path)) INTO NAME key VALUE value
), listed AS (
    SELECT 1 AS turn, file_path, family, key,
        if(family = 'measurement_conditions' AND key IN ('CCDTemperature', 'DCCCDTemperature'),
            regexp_extract(value, '[^ \t\r]+'), value) AS value
    FROM spectro_attributes
    UNION ALL SELECT 2, file_path, 'general_information', 'file_abs_path', file_path FROM spectral_summary
    UNION ALL SELECT 2, file_path, 'general_information', 'file_name', split_part(file_path, '/', -1)
        FROM spectral_summary
    UNION ALL SELECT 2, file_path, if(key IN ('swr', 'mwr', 'lwr', 'narr'), 'results', 'uv'), key, value::TEXT
        FROM derived
    UNION ALL SELECT 2, file_path, 'sp_ird', wl::TEXT, ird::TEXT FROM spectro_points
)
SELECT file_path, family, key, arg_max(value, turn) AS value FROM listed GROUP BY ALL

-- uses: measurements, measurement_cells
WITH wanted AS (
    SELECT file_path, unnest([
        'CCT', 'Photometric', 'IntegrationTime', 'Serial', 'Comment', 'UVA', 'uva', 'swr', '550', 'Ozone'
    ]) AS attribute
    FROM measurements
), named AS (
    SELECT *, if(family = 'sp_ird', regexp_replace(key, '\.0$', ''), key) AS attribute FROM measurement_cells
)
SELECT file_path, attribute, family AS found_in, as_number(value) AS number_value,
    if(number_value IS NULL, value, NULL) AS text_value
FROM wanted LEFT JOIN named USING (file_path, attribute)
QUALIFY row_number() OVER (
    PARTITION BY file_path, attribute
    ORDER BY list_position(['measurement_conditions', 'results', 'general_information', 'sp_ird', 'uv'], family)
) = 1

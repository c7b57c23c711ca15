-- The trimmed lines of every valid spectrometer file, each with the section it stands in.
WITH split AS (
    SELECT file_path, string_split(content, E'\n') AS texts FROM spectro_files
), numbered AS (
    SELECT file_path, unnest(texts) AS raw, generate_subscripts(texts, 1) AS line_no
    FROM split WHERE trimmed(texts[1]) = '[Curve Information]'
), titled AS (
    SELECT file_path, line_no, trimmed(raw) AS line,
        CASE line WHEN '[Measurement Conditions]' THEN 'measurement_conditions' WHEN '[Results]' THEN 'results'
            WHEN '[General Information]' THEN 'general_information' WHEN 'Data' THEN 'data' END AS opens
    FROM numbered
)
SELECT file_path, line_no, line, last_value(opens IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY line_no) AS family
FROM titled

SELECT
    file_id, folder, file_name,
    CASE WHEN ends_with(file_name, '.json') THEN 'json' WHEN ends_with(file_name, '.csv') THEN 'csv' ELSE 'unknown'
    END AS route,
    CASE WHEN route = 'csv' THEN len(regexp_extract_all(coalesce(file_text, ''), '[^\r\n]+'))
         WHEN route = 'json' AND json_type(doc) = 'ARRAY' THEN json_array_length(doc)::BIGINT
         WHEN route = 'json' AND json_type(doc) = 'OBJECT' THEN 1
    END AS record_count
FROM (SELECT *, try_cast(file_text AS JSON) AS doc FROM landing_files)
WHERE NOT starts_with(file_name, '.')

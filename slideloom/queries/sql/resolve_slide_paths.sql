SELECT *, EXISTS (SELECT 1 FROM slide_files f WHERE f.full_path = source_path) AS source_path_exists
FROM (
    SELECT slide_id, full_path, '/archive/scans/' || source || '/' || slide_id || '.svs' AS source_path
    FROM waiting LEFT JOIN archived USING (slide_id) LEFT JOIN data_set USING (slide_id)
)

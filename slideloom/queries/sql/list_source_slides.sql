SELECT DISTINCT
    full_path,
    string_split(full_path, '/')[-1] AS file_name,
    array_to_string(string_split(file_name, '.')[:-2], '.') AS patching_id,
    string_split(file_name, '.svs')[1] AS feature_id,
    replace(file_name, '.svs', '') AS heatmap_id,
    patching_id = feature_id AND feature_id = heatmap_id AS ids_agree
FROM slide_files
WHERE regexp_full_match(full_path, '/archive/scans/(inbox|rescans|ridge)/[^/]*\.svs[^/]*')

SELECT full_path, case_id, slide_id, label
FROM (SELECT *, if(len(parts) = 4, slide_id, parts[-2]) AS case_id FROM archived)
JOIN (SELECT * FROM case_labels QUALIFY line_no = max(line_no) OVER (PARTITION BY case_id)) USING (case_id)

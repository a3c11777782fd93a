SELECT count(*) AS slides_found, count(DISTINCT case_id) AS cases_found,
       count(*) FILTER (case_id IN (SELECT case_id FROM case_labels)) AS slides_written
FROM (SELECT if(len(parts) = 4, slide_id, parts[-2]) AS case_id FROM archived)

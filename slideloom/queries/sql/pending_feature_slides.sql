SELECT *,
       CASE WHEN bag_size > 0 THEN 'already_exist' WHEN n_patches > 0 THEN 'unusable'
            WHEN n_contours > 0 THEN 'to_extract' ELSE 'to_segment' END AS status
FROM (
    SELECT slide_id,
           (SELECT count(*) FROM tissue_contours c WHERE c.slide_id = s.slide_id) AS n_contours,
           (SELECT count(DISTINCT patch_id) FROM patch_features p WHERE p.slide_id = s.slide_id) AS n_patches,
           (SELECT count(*) FROM bag_patches b WHERE b.slide_id = s.slide_id) AS bag_size
    FROM data_set s
)

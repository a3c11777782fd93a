WITH data_set AS (SELECT DISTINCT * FROM slides),
classes (task, y, name) AS (
    VALUES ('tumor', 0, 'normal_tissue'), ('tumor', 1, 'tumor_tissue'),
           ('subtype', 0, 'subtype_1'), ('subtype', 1, 'subtype_2'), ('subtype', 2, 'subtype_3')
),
classed AS (
    SELECT task, slide_id, case_id, source, y
    FROM data_set JOIN classes ON name = CASE task WHEN 'tumor' THEN label ELSE subtype END
),
case_votes AS (
    SELECT task, case_id, sum(n)::BIGINT AS n_slides, max(y) AS y_max, first(y ORDER BY n DESC, y) AS y_majority
    FROM (SELECT task, case_id, y, count(*) AS n FROM classed WHERE case_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
archived AS (
    SELECT DISTINCT full_path, string_split(full_path, '/') AS parts, left(parts[-1], -4) AS slide_id
    FROM slide_files
    WHERE starts_with(full_path, '/archive/scans/') AND regexp_matches(right(full_path, 4), '\.[sS][vV][sS]')
),
entries AS (
    SELECT DISTINCT *, if(ends_with(slide_name, '.svs'), left(slide_name, -4), slide_name) AS slide_id
    FROM process_list
),
current_entries AS (
    SELECT * FROM entries WHERE slide_id IS NOT NULL QUALIFY entry_id = max(entry_id) OVER (PARTITION BY slide_id)
),
waiting AS (SELECT * FROM current_entries WHERE process = 1 OR process IS NULL),
rois AS (
    SELECT slide_id, x1, y1, x2, y2 FROM current_entries
    WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL
),
listed AS (
    SELECT task, fold, 'train' AS split, train AS slide_id FROM split_files WHERE train IS NOT NULL
    UNION SELECT task, fold, 'val', val FROM split_files WHERE val IS NOT NULL
    UNION SELECT task, fold, 'test', test FROM split_files WHERE test IS NOT NULL
),
bag_patches AS (
    SELECT DISTINCT * FROM patch_features WHERE len(features) = 32 AND list_bool_and([isfinite(v) FOR v IN features])
),
ranked_scores AS (
    SELECT *,
           rank() OVER (PARTITION BY slide_id, grid ORDER BY score)
               + (count(*) OVER (PARTITION BY slide_id, grid, score) - 1) / 2 AS average_rank,
           count(*) OVER (PARTITION BY slide_id, grid) AS n_scores
    FROM patch_scores WHERE isfinite(score)
),
ring_sides AS (
    SELECT slide_id, contour_no, ring_no, a, b, a.x::HUGEINT * b.y - b.x::HUGEINT * a.y AS swept
    FROM (
        SELECT *, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
        FROM (
            SELECT slide_id, contour_no, 0 AS ring_no, ring FROM tissue_contours
            UNION ALL SELECT slide_id, contour_no, generate_subscripts(holes, 1), unnest(holes) FROM tissue_contours
        )
    )
),
outputs AS (
    SELECT DISTINCT *,
           coalesce(y IS NOT NULL AND list_bool_and([isfinite(v) FOR v IN logits])
                                  AND list_bool_and([isfinite(v) FOR v IN probs]), false) AS usable
    FROM bag_outputs
),
usable_outputs AS (
    SELECT *, list_position(probs, list_max(probs)) - 1 AS y_hat,
           list_max(logits)::DOUBLE - logits[y + 1]
               + ln(list_sum([exp(z::DOUBLE - list_max(logits)) FOR z IN logits])) AS cross_entropy
    FROM outputs WHERE usable
),
final_outputs AS (SELECT * FROM usable_outputs WHERE epoch IS NULL),
class_scores AS (
    SELECT *, y = class_no AS positive
    FROM (
        SELECT run, fold, split, y, (generate_subscripts(probs, 1) - 1)::INT AS class_no, unnest(probs) AS score
        FROM final_outputs
    )
),
class_aucs AS (
    SELECT run, fold, split, class_no, avg((p.score > n.score)::INT + (p.score = n.score)::INT / 2) AS auc
    FROM class_scores p JOIN class_scores n USING (run, fold, split, class_no)
    WHERE p.positive AND NOT n.positive
    GROUP BY ALL
)

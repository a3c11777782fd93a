WITH typed_lists AS (SELECT keep_ids AS typed FROM waiting UNION SELECT exclude_ids FROM waiting),
id_lists AS (
    SELECT typed,
           CASE WHEN coalesce(typed, '') IN ('', 'none') THEN []::INT[]
                WHEN regexp_full_match(typed, ' *[0-9]{1,9} *(, *[0-9]{1,9} *)*')
                THEN list_sort(list_distinct(try_cast(string_split(typed, ',') AS INT[]))) END AS ids
    FROM typed_lists
),
filled AS (
    SELECT slide_id, coalesce(seg_level, -1) AS seg_level, coalesce(sthresh, 8) AS sthresh,
           coalesce(mthresh, 7) AS mthresh, coalesce(close_size, 4) AS close_size,
           coalesce(use_otsu, false) AS use_otsu, coalesce(a_t, 1) AS a_t, coalesce(a_h, 1) AS a_h,
           coalesce(max_n_holes, 2) AS max_n_holes, coalesce(use_padding, true) AS use_padding,
           coalesce(nullif(contour_fn, ''), 'four_pt') AS contour_fn, kept.ids AS keep_ids, dropped.ids AS exclude_ids
    FROM waiting
    JOIN id_lists kept ON kept.typed IS NOT DISTINCT FROM waiting.keep_ids
    JOIN id_lists dropped ON dropped.typed IS NOT DISTINCT FROM waiting.exclude_ids
)
SELECT *,
       keep_ids IS NOT NULL AND exclude_ids IS NOT NULL AND sthresh BETWEEN 0 AND 255
           AND mthresh BETWEEN 1 AND 255 AND mthresh % 2 = 1 AND least(a_t, a_h, max_n_holes) >= 0
           AND contour_fn IN ('four_pt', 'four_pt_hard', 'center', 'basic') AS valid
FROM filled

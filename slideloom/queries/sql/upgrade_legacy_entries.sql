SELECT entry_id, slide_id, old_level,
       (a::HUGEINT * levels[1].w * levels[1].h
            // (262144::HUGEINT * levels[old_level + 1].w * levels[old_level + 1].h))::BIGINT AS a_t
FROM (
    SELECT *,
           CASE WHEN seg_level IS NULL OR seg_level = -1 THEN len(levels) - 1
                WHEN seg_level >= 0 AND seg_level < len(levels) THEN seg_level END::INT AS old_level
    FROM entries LEFT JOIN data_set USING (slide_id)
    WHERE a IS NOT NULL
)

WITH sizes AS (
    SELECT slide_id, level, size.w::HUGEINT AS w, size.h::HUGEINT AS h, w0, h0, (w0 / w + h0 / h) / 2 AS downsample
    FROM (
        SELECT slide_id, levels[1].w::HUGEINT AS w0, levels[1].h::HUGEINT AS h0,
               (generate_subscripts(levels, 1) - 1)::INT AS level, unnest(levels) AS size
        FROM data_set
    )
),
seg AS (SELECT * FROM sizes WHERE downsample <= 64 QUALIFY level = max(level) OVER (PARTITION BY slide_id)),
vis AS (SELECT * FROM sizes WHERE downsample <= 32 QUALIFY level = max(level) OVER (PARTITION BY slide_id))
SELECT slide_id, seg.level AS seg_level, vis.level AS vis_level, seg.downsample AS seg_downsample,
       seg.w * seg.h > 100000000 AS too_large, (262144 * seg.w * seg.h // (seg.w0 * seg.h0))::BIGINT AS unit_area,
       if(greatest(vis.w, vis.h) > 1024, vis.w * 1024 // greatest(vis.w, vis.h), vis.w)::INT AS canvas_w,
       if(greatest(vis.w, vis.h) > 1024, vis.h * 1024 // greatest(vis.w, vis.h), vis.h)::INT AS canvas_h
FROM seg JOIN vis USING (slide_id)

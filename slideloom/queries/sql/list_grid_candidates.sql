SELECT slide_id, contour_no, x::INT AS x, unnest(generate_series(min_y, max_y, 256))::INT AS y
FROM (
    SELECT slide_id, contour_no, unnest(generate_series(min(v.x), max(v.x), 256)) AS x, min(v.y) min_y, max(v.y) max_y
    FROM (SELECT slide_id, contour_no, unnest(ring) AS v FROM tissue_contours)
    GROUP BY slide_id, contour_no
)

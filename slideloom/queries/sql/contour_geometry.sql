WITH rings AS (
    SELECT slide_id, contour_no, ring_no, min(a.x) AS x, min(a.y) AS y,
           max(a.x) - min(a.x) + 1 AS w, max(a.y) - min(a.y) + 1 AS h, abs(sum(swept)) / 2 AS area,
           sum(swept * a.x + swept * b.x) / nullif(3 * sum(swept), 0) AS centroid_x,
           sum(swept * a.y + swept * b.y) / nullif(3 * sum(swept), 0) AS centroid_y
    FROM ring_sides
    GROUP BY ALL
)
SELECT slide_id, contour_no, x, y, w, h, area,
       sum(if(ring_no = 0, area, -area)) OVER (PARTITION BY slide_id, contour_no) AS net_area, centroid_x, centroid_y
FROM rings
QUALIFY ring_no = 0

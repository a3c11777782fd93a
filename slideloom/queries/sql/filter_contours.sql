WITH rings AS (SELECT slide_id, contour_no, ring_no, abs(sum(swept)) / 2 AS area FROM ring_sides GROUP BY ALL),
judged AS (
    SELECT *, ring_no > 0 AND area > 262144 AND row_number() OVER by_size <= 2 AS kept
    FROM rings
    WINDOW by_size AS (PARTITION BY slide_id, contour_no, ring_no > 0 ORDER BY area DESC, ring_no)
)
SELECT slide_id, contour_no, sum(if(ring_no = 0, area, -area)) AS net_area,
       coalesce(list((ring_no - 1)::INT ORDER BY area DESC, ring_no) FILTER (kept), []) AS kept_holes,
       coalesce(sum(area) FILTER (kept), 0) AS kept_hole_area
FROM judged
GROUP BY slide_id, contour_no
HAVING net_area > 262144

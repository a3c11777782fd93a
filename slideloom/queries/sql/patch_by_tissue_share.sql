WITH share_rings AS (
    SELECT slide_id, contour_no, unnest(rings) AS ring, generate_subscripts(rings, 1) - 1 AS ring_no
    FROM (SELECT *, list_prepend(ring, coalesce(holes, [])) AS rings FROM tissue_contours)
), share_edges AS (
    SELECT slide_id, contour_no, ring_no, a.x::DOUBLE AS x0, a.y::DOUBLE AS y0, (b.x - x0) / (b.y - y0) AS slope,
        least(a.y, b.y) AS low, greatest(a.y, b.y) AS high
    FROM (SELECT *, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM share_rings)
    WHERE a.y != b.y
), share_corners AS (
    SELECT slide_id, contour_no, x, unnest(generate_series(min_y, max_y, 256)) AS y
    FROM (
        SELECT slide_id, contour_no, unnest(generate_series(min(v.x), max(v.x), 256)) AS x,
            min(v.y) AS min_y, max(v.y) AS max_y
        FROM (SELECT slide_id, contour_no, unnest(ring) AS v FROM tissue_contours) GROUP BY slide_id, contour_no
    )
), share_cuts AS (
    -- Every height at which an edge or a row of patches ends, or two edges cross.
    SELECT slide_id, contour_no, unnest([low, high])::DOUBLE AS y FROM share_edges
    UNION SELECT slide_id, contour_no, unnest([y, y + 256]) FROM share_corners
    UNION SELECT slide_id, contour_no, a.y0 + (b.x0 + b.slope * (a.y0 - b.y0) - a.x0) / (a.slope - b.slope) AS meeting
    FROM share_edges a JOIN share_edges b USING (slide_id, contour_no)
    WHERE a.slope < b.slope AND meeting > greatest(a.low, b.low) AND meeting < least(a.high, b.high)
), share_pieces AS (
    SELECT slide_id, contour_no, ring_no, y, next_y - y AS height, row_number() OVER () AS piece,
        x0 + slope * (y - y0) AS top, x0 + slope * (next_y - y0) AS bottom
    FROM (SELECT *, lead(y) OVER (PARTITION BY slide_id, contour_no ORDER BY y) AS next_y FROM share_cuts)
    JOIN share_edges USING (slide_id, contour_no)
    WHERE low <= y AND next_y <= high
), share_turns AS (
    SELECT *,
        row_number() OVER (PARTITION BY slide_id, contour_no, y, ring_no ORDER BY top + bottom, piece) % 2 * 2 - 1 turn
    FROM share_pieces
), share_insides AS (
    SELECT *,
        (sum(if(ring_no = 0, turn, 0)) OVER slab = 1 AND sum(if(ring_no > 0, turn, 0)) OVER slab = 0)::INT AS inside
    FROM share_turns WINDOW slab AS (PARTITION BY slide_id, contour_no, y ORDER BY top + bottom, piece)
), share_borders AS (
    SELECT slide_id, contour_no, y AS slab_y, least(top, bottom) AS near, greatest(top, bottom) AS far,
        height * (inside - lag(inside, 1, 0) OVER slab) AS weight
    FROM share_insides WINDOW slab AS (PARTITION BY slide_id, contour_no, y ORDER BY top + bottom, piece)
), share_sums AS (
    -- A border adds, or takes away, what lies between it and the patch's right side but not its left side.
    SELECT slide_id, contour_no, x, y, sum(weight * sign * CASE
        WHEN side <= near THEN 0 WHEN side >= far THEN side - (near + far) / 2 ELSE (side - near) ^ 2 / (far - near) / 2
    END) / 65536 AS share
    FROM (SELECT *, unnest([x, x + 256]) AS side, unnest([-1, 1]) AS sign FROM share_corners)
    JOIN share_borders USING (slide_id, contour_no)
    WHERE slab_y >= y AND slab_y < y + 256
    GROUP BY ALL
)
SELECT slide_id, contour_no, x::INT AS x, y::INT AS y, if(share >= 0.000001, share, 0) AS tissue_share,
    round(tissue_share, 6) >= 0.6 AS kept
FROM share_corners LEFT JOIN share_sums USING (slide_id, contour_no, x, y)

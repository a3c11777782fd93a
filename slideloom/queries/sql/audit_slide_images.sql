SELECT slide_id, level_w, level_h,
    (ceil(level_w / 64) * ceil(level_h / 64))::BIGINT
        - count(DISTINCT (tile_x, tile_y)) FILTER (octet_length(rgb) = 3 * w * h) AS n_bad_tiles,
    n_bad_tiles = 0 AS is_whole
FROM slide_tiles
GROUP BY slide_id, level_w, level_h
